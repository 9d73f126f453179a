SELECT * FROM (
  SELECT g.id AS gage_id, g.serial_number, g.gage_type, e.last_calibrated,
         CAST(e.last_calibrated + INTERVAL 12 MONTH AS DATE) AS due_date,
         CAST(DATE '2026-01-01' - CAST(e.last_calibrated + INTERVAL 12 MONTH AS DATE) AS INTEGER) AS days_overdue
    FROM gage_registry g LEFT JOIN (SELECT gage_id, max(date_calibrated) AS last_calibrated FROM calibration_events
                                     WHERE date_calibrated <= DATE '2026-01-01' GROUP BY gage_id) e ON e.gage_id = g.id)
 WHERE due_date IS NULL OR days_overdue >= 0
