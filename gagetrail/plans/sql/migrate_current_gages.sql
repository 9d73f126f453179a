SELECT c.id, c.serial_number, c.date_calibrated, CASE WHEN g.id IS NULL THEN 'new' ELSE 'known' END AS gage,
       CASE WHEN c.date_calibrated IS NULL THEN 'undated'
            WHEN EXISTS (SELECT 1 FROM calibration_events e WHERE e.gage_id = g.id AND e.date_calibrated = c.date_calibrated) THEN 'present'
            ELSE 'added' END AS event
  FROM current_gages c LEFT JOIN gage_registry g ON g.serial_number = c.serial_number
