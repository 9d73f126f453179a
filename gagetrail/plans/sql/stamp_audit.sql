WITH acc AS (SELECT * FROM {IMPORT_BATCH} WHERE len(errors) = 0),
     new_gages AS (SELECT DISTINCT serial_number FROM acc),
     l AS (SELECT * FROM {SYNC_LAST})
SELECT 'gages' AS "table", COALESCE(g.serial_number, n.serial_number) AS serial_number,
       CASE WHEN g.serial_number IS NOT NULL THEN g.created_at ELSE TIMESTAMP '2027-01-01 00:00:00' END AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at
  FROM gage_registry g FULL OUTER JOIN new_gages n ON g.serial_number = n.serial_number
UNION ALL
SELECT 'gage_current', COALESCE(c.serial_number, l.serial_number), CAST(NULL AS TIMESTAMP),
       CASE WHEN l.serial_number IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.updated_at END
  FROM current_gages c FULL OUTER JOIN l ON c.serial_number = l.serial_number
