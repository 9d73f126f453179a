SELECT c.id AS event_id, c.gage_id, g.serial_number, c.date_calibrated
  FROM calibration_events c JOIN gage_registry g ON c.gage_id = g.id
