WITH targets AS (
  SELECT g.serial_number, e.date_calibrated, max(e.id) AS calibration_id
    FROM calibration_events e JOIN gage_registry g ON g.id = e.gage_id GROUP BY ALL),
hits AS (
  SELECT b.*, t.calibration_id FROM {IMPORT_BATCH} b
    JOIN targets t ON t.serial_number = b.serial_number AND t.date_calibrated = b.import_date WHERE len(b.errors) = 0),
cells AS (
  SELECT _file, _row, calibration_id, unnest(['A', 'A', 'A', 'B', 'B', 'B', 'C', 'C', 'C']) AS checkpoint,
         unnest([1, 2, 3, 1, 2, 3, 1, 2, 3]) AS reading_number,
         unnest([v_a1, v_a2, v_a3, v_b1, v_b2, v_b3, v_c1, v_c2, v_c3]) AS value FROM hits),
sent AS (
  SELECT calibration_id, checkpoint, reading_number, arg_max(value, (_file, _row)) AS value
    FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT r.calibration_id, r.checkpoint, r.reading_number, COALESCE(s.value, r.value) AS value,
       CASE WHEN s.value IS NULL THEN 'kept' ELSE 'replaced' END AS change
  FROM calibration_readings r LEFT JOIN sent s USING (calibration_id, checkpoint, reading_number)
UNION ALL
SELECT s.*, 'added' FROM sent s ANTI JOIN calibration_readings r USING (calibration_id, checkpoint, reading_number)
