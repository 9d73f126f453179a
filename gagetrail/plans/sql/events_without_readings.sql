SELECT c.id, c.gage_id, c.date_calibrated
  FROM calibration_events c
 WHERE c.gage_id IN (SELECT id FROM gage_registry)
   AND NOT EXISTS (SELECT 1 FROM calibration_readings r WHERE r.calibration_id = c.id)
