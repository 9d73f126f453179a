(SELECT _file, _row, serial_number, gage_type, manufacturer, model_number, graduation,
        "procedure" AS procedure_name, procedure_number, sn_gage_used_to_cal,
        COALESCE(f_mdy_slash, f_ymd, f_mdy_dash, f_mdy_short) AS date_calibrated, calibrated_by,
        checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes, raw_date,
        list_sort(list_filter([
          CASE WHEN length(serial_number) > 50 THEN 'serial_number:too_long' END,
          CASE WHEN length("procedure") > 50 THEN 'procedure_name:too_long' END,
          CASE WHEN length(procedure_number) > 50 THEN 'procedure_number:too_long' END,
          CASE WHEN length(sn_gage_used_to_cal) > 50 THEN 'sn_gage_used_to_cal:too_long' END,
          CASE WHEN length(calibrated_by) > 50 THEN 'calibrated_by:too_long' END,
          CASE WHEN length(gage_type) > 100 THEN 'gage_type:too_long' END,
          CASE WHEN length(manufacturer) > 100 THEN 'manufacturer:too_long' END,
          CASE WHEN length(model_number) > 100 THEN 'model_number:too_long' END,
          CASE WHEN length(graduation) > 20 THEN 'graduation:too_long' END,
          CASE WHEN length(checkpoint_a_value) > 20 THEN 'checkpoint_a_value:too_long' END,
          CASE WHEN length(checkpoint_b_value) > 20 THEN 'checkpoint_b_value:too_long' END,
          CASE WHEN length(checkpoint_c_value) > 20 THEN 'checkpoint_c_value:too_long' END,
          CASE WHEN length(status) > 20 THEN 'status:too_long' END
        ], lambda x: x IS NOT NULL)) AS errors
   FROM {DATED})
