SELECT l.serial_number, l.gage_type, l.manufacturer, l.model_number, l.graduation, l.procedure_name,
       l.procedure_number, l.sn_gage_used_to_cal, l.date_calibrated, l.calibrated_by, l.checkpoint_a_value,
       l.checkpoint_b_value, l.checkpoint_c_value, l.status, l.notes,
       CASE WHEN EXISTS (SELECT 1 FROM current_gages c WHERE c.serial_number = l.serial_number) THEN 'update' ELSE 'insert' END AS action,
       TIMESTAMP '2027-01-01 00:00:00' AS updated_at
  FROM {SYNC_LAST} l
