SELECT _file, _row,
       struct_pack(serial_number, gage_type, manufacturer, model_number, graduation, "procedure", procedure_number) AS gage,
       struct_pack(sn_gage_used_to_cal, date_calibrated, calibrated_by, checkpoint_a_value, checkpoint_b_value,
                   checkpoint_c_value, status, notes) AS event
  FROM {KEYED}
