WITH accepted AS (
  SELECT _file, _row, serial_number, gage_type, manufacturer, model_number, graduation, "procedure", procedure_number,
         to_json([gage_type, manufacturer, model_number, graduation, "procedure", procedure_number]) AS now
    FROM {IMPORT_BATCH} WHERE len(errors) = 0),
marked AS (
  SELECT *, CASE WHEN now = lag(now) OVER (PARTITION BY serial_number ORDER BY _file, _row) THEN 0 ELSE 1 END AS fresh FROM accepted),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY serial_number ORDER BY _file, _row) AS version FROM marked)
SELECT serial_number, CAST(version AS INTEGER) AS version, any_value(gage_type) AS gage_type, any_value(manufacturer) AS manufacturer,
       any_value(model_number) AS model_number, any_value(graduation) AS graduation, any_value("procedure") AS "procedure",
       any_value(procedure_number) AS procedure_number,
       arg_min(_file, (_file, _row)) AS from_file, arg_min(_row, (_file, _row)) AS from_row,
       arg_max(_file, (_file, _row)) AS to_file, arg_max(_row, (_file, _row)) AS to_row, count(*) AS row_count,
       version = max(version) OVER (PARTITION BY serial_number) AS is_current
  FROM numbered GROUP BY serial_number, numbered.version
