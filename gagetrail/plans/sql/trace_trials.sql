WITH traced AS (
  SELECT t.*, g.id IS NOT NULL AS known_gage,
         (SELECT e.id FROM calibration_events e WHERE e.gage_id = g.id AND e.date_calibrated <= CAST(t.recorded_at AS DATE)
           ORDER BY e.date_calibrated DESC, e.id DESC LIMIT 1) AS calibration_id
    FROM trial_records t LEFT JOIN gage_registry g ON g.serial_number = t.serial_number)
SELECT t.record_id, t.serial_number, t.recorded_at, t.known_gage, t.calibration_id, e.date_calibrated, e.calibrated_by,
       e.sn_gage_used_to_cal, e.status,
       coalesce(CAST(t.recorded_at AS DATE) < CAST(e.date_calibrated + INTERVAL 12 MONTH AS DATE), false) AS valid
  FROM traced t LEFT JOIN calibration_events e ON e.id = t.calibration_id
