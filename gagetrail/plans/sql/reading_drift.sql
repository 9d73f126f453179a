SELECT g.id AS gage_id, r.checkpoint, g.serial_number, count(*) AS readings,
       min(e.date_calibrated) AS first_date, max(e.date_calibrated) AS last_date,
       round(regr_slope(CAST(r.value AS DOUBLE), e.date_calibrated - DATE '2022-01-01') * 365.25, 9) AS drift_per_year
  FROM calibration_readings r JOIN calibration_events e ON e.id = r.calibration_id JOIN gage_registry g ON g.id = e.gage_id
 WHERE r.value IS NOT NULL AND r.checkpoint IN ('A', 'B', 'C')
 GROUP BY g.id, r.checkpoint, g.serial_number
HAVING count(DISTINCT e.date_calibrated) > 1
