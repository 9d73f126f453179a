WITH acc AS (SELECT * FROM {IMPORT_BATCH} WHERE len(errors) = 0),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY _file DESC, _row DESC) AS rn FROM acc) WHERE rn = 1)
SELECT COALESCE(l.serial_number, g.serial_number) AS serial_number,
       CASE WHEN l.serial_number IS NOT NULL THEN l.gage_type ELSE g.gage_type END AS gage_type,
       CASE WHEN l.serial_number IS NOT NULL THEN l.manufacturer ELSE g.manufacturer END AS manufacturer,
       CASE WHEN l.serial_number IS NOT NULL THEN l.model_number ELSE g.model_number END AS model_number,
       CASE WHEN l.serial_number IS NOT NULL THEN l.graduation ELSE g.graduation END AS graduation,
       CASE WHEN l.serial_number IS NOT NULL THEN l."procedure" ELSE g."procedure" END AS "procedure",
       CASE WHEN l.serial_number IS NOT NULL THEN l.procedure_number ELSE g.procedure_number END AS procedure_number,
       CASE WHEN g.serial_number IS NOT NULL THEN g.created_at ELSE TIMESTAMP '2027-01-01 00:00:00' END AS created_at
  FROM gage_registry g FULL OUTER JOIN last l ON g.serial_number = l.serial_number
