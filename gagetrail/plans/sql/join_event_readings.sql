SELECT c.id AS event_id, r.id AS reading_id, r.checkpoint, r.reading_number, r.value
  FROM calibration_events c LEFT JOIN calibration_readings r ON r.calibration_id = c.id
