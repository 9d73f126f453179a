SELECT c.id AS event_id, c.date_calibrated,
       row_number() OVER (ORDER BY c.date_calibrated DESC, c.id ASC) AS "rank"
  FROM calibration_events c JOIN gage_registry g ON c.gage_id = g.id
