WITH all_rows AS (SELECT DISTINCT ON (_file, _row) _file, _row, serial_number FROM calibration_rows),
     b AS (SELECT * FROM {IMPORT_BATCH})
SELECT f._file,
       (SELECT count(*) FROM b WHERE b._file = f._file) AS found,
       (SELECT count(*) FROM b WHERE b._file = f._file AND len(errors) = 0) AS imported,
       (SELECT count(*) FROM b WHERE b._file = f._file AND len(errors) > 0) AS rejected,
       (SELECT count(DISTINCT serial_number) FROM b WHERE b._file = f._file AND len(errors) = 0) AS gages,
       (SELECT count(*) FROM all_rows a WHERE a._file = f._file
           AND (a.serial_number IS NULL OR a.serial_number = '')) AS skipped
  FROM (SELECT DISTINCT _file FROM calibration_rows) f
