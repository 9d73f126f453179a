SELECT 'stored' AS source, g.serial_number, c.date_calibrated, c.calibrated_by, c.created_at
  FROM calibration_events c LEFT JOIN gage_registry g ON g.id = c.gage_id
UNION ALL
SELECT 'load', serial_number, import_date, calibrated_by, TIMESTAMP '2027-01-01 00:00:00'
  FROM {IMPORT_BATCH} WHERE len(errors) = 0
