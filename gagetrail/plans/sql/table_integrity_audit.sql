SELECT DISTINCT * FROM (
  SELECT 'gage_registry' AS table_name, id, 'null_serial' AS rule FROM gage_registry WHERE serial_number IS NULL
  UNION ALL SELECT 'current_gages', id, 'null_serial' FROM current_gages WHERE serial_number IS NULL
  UNION ALL SELECT 'gage_registry', id, 'duplicate_serial' FROM gage_registry
      WHERE serial_number IN (SELECT serial_number FROM gage_registry GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'current_gages', id, 'duplicate_serial' FROM current_gages
      WHERE serial_number IN (SELECT serial_number FROM current_gages GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'calibration_events', id, 'orphan_gage' FROM calibration_events c
      WHERE gage_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gage_registry g WHERE g.id = c.gage_id)
  UNION ALL SELECT 'calibration_readings', id, 'orphan_calibration' FROM calibration_readings r
      WHERE calibration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calibration_events c WHERE c.id = r.calibration_id)
  UNION ALL SELECT 'calibration_readings', id, 'duplicate_reading' FROM calibration_readings
      WHERE (calibration_id, checkpoint, reading_number) IN (
        SELECT (calibration_id, checkpoint, reading_number) FROM calibration_readings
         WHERE calibration_id IS NOT NULL GROUP BY calibration_id, checkpoint, reading_number HAVING count(*) > 1)
  UNION ALL SELECT 'gage_registry', id, 'too_long' FROM gage_registry
      WHERE length(serial_number) > 50 OR length("procedure") > 50 OR length(procedure_number) > 50
         OR length(gage_type) > 100 OR length(manufacturer) > 100 OR length(model_number) > 100 OR length(graduation) > 20
  UNION ALL SELECT 'calibration_events', id, 'too_long' FROM calibration_events
      WHERE length(sn_gage_used_to_cal) > 50 OR length(calibrated_by) > 50 OR length(checkpoint_a_value) > 20
         OR length(checkpoint_b_value) > 20 OR length(checkpoint_c_value) > 20 OR length(status) > 20
  UNION ALL SELECT 'calibration_readings', id, 'too_long' FROM calibration_readings WHERE length(checkpoint) > 1
  UNION ALL SELECT 'current_gages', id, 'too_long' FROM current_gages
      WHERE length(serial_number) > 50 OR length(procedure_name) > 50 OR length(procedure_number) > 50
         OR length(sn_gage_used_to_cal) > 50 OR length(calibrated_by) > 50
         OR length(gage_type) > 100 OR length(manufacturer) > 100 OR length(model_number) > 100
         OR length(graduation) > 20 OR length(checkpoint_a_value) > 20 OR length(checkpoint_b_value) > 20
         OR length(checkpoint_c_value) > 20 OR length(status) > 20)
