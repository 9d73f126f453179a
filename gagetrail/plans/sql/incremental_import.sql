WITH acc AS (SELECT * FROM {IMPORT_BATCH} WHERE len(errors) = 0),
     last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY _file DESC, _row DESC) AS rn
                               FROM acc) WHERE rn = 1),
     g AS (SELECT COALESCE(l.serial_number, r.serial_number) AS serial_number, r.id AS stored_id,
                  CASE WHEN l.serial_number IS NOT NULL THEN l.gage_type ELSE r.gage_type END AS gage_type,
                  CASE WHEN l.serial_number IS NOT NULL THEN l.manufacturer ELSE r.manufacturer END AS manufacturer,
                  CASE WHEN l.serial_number IS NOT NULL THEN l.model_number ELSE r.model_number END AS model_number,
                  CASE WHEN l.serial_number IS NOT NULL THEN l.graduation ELSE r.graduation END AS graduation,
                  CASE WHEN l.serial_number IS NOT NULL THEN l."procedure" ELSE r."procedure" END AS "procedure",
                  CASE WHEN l.serial_number IS NOT NULL THEN l.procedure_number ELSE r.procedure_number END AS procedure_number
             FROM gage_registry r FULL OUTER JOIN last l ON r.serial_number = l.serial_number),
     prior_events AS (SELECT gage_id, count(*) AS n FROM calibration_events GROUP BY 1),
     prior_readings AS (SELECT c.gage_id, count(*) AS n FROM calibration_readings m
                          JOIN calibration_events c ON c.id = m.calibration_id GROUP BY 1),
     new_events AS (SELECT serial_number, count(*) AS n,
                           sum(CAST(readings AS BIGINT)) AS r FROM (
                       SELECT serial_number,
                              (v_a1 IS NOT NULL)::INT + (v_a2 IS NOT NULL)::INT + (v_a3 IS NOT NULL)::INT
                            + (v_b1 IS NOT NULL)::INT + (v_b2 IS NOT NULL)::INT + (v_b3 IS NOT NULL)::INT
                            + (v_c1 IS NOT NULL)::INT + (v_c2 IS NOT NULL)::INT + (v_c3 IS NOT NULL)::INT AS readings
                         FROM acc) GROUP BY 1)
SELECT g.serial_number, g.gage_type, g.manufacturer, g.model_number, g.graduation, g."procedure", g.procedure_number,
       COALESCE(pe.n, 0) + COALESCE(ne.n, 0) AS events,
       COALESCE(pr.n, 0) + COALESCE(ne.r, 0) AS readings
  FROM g
  LEFT JOIN prior_events pe ON pe.gage_id = g.stored_id
  LEFT JOIN prior_readings pr ON pr.gage_id = g.stored_id
  LEFT JOIN new_events ne ON ne.serial_number = g.serial_number
