SELECT g.id, g.serial_number FROM gage_registry g
 WHERE NOT EXISTS (SELECT 1 FROM calibration_events c WHERE c.gage_id = g.id)
