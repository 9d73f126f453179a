WITH bad AS (
  SELECT * FROM calibration_readings
   WHERE abs(value) > CASE checkpoint WHEN 'A' THEN 0.0005 WHEN 'B' THEN 0.0006 WHEN 'C' THEN 0.0007 END)
SELECT e.id AS calibration_id, g.serial_number, e.date_calibrated, e.calibrated_by, e.sn_gage_used_to_cal, e.status,
       (SELECT count(*) FROM bad WHERE calibration_id = e.id) AS out_of_range,
       (SELECT value FROM bad WHERE calibration_id = e.id AND checkpoint = 'A' ORDER BY abs(value) DESC, value DESC LIMIT 1) AS a_worst,
       (SELECT value FROM bad WHERE calibration_id = e.id AND checkpoint = 'B' ORDER BY abs(value) DESC, value DESC LIMIT 1) AS b_worst,
       (SELECT value FROM bad WHERE calibration_id = e.id AND checkpoint = 'C' ORDER BY abs(value) DESC, value DESC LIMIT 1) AS c_worst
  FROM calibration_events e LEFT JOIN gage_registry g ON g.id = e.gage_id
 WHERE e.id IN (SELECT calibration_id FROM bad)
