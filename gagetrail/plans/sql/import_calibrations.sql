SELECT _file, _row, serial_number, sn_gage_used_to_cal, import_date AS date_calibrated, calibrated_by,
       checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes,
       CAST((v_a1 IS NOT NULL)::INT + (v_a2 IS NOT NULL)::INT + (v_a3 IS NOT NULL)::INT
          + (v_b1 IS NOT NULL)::INT + (v_b2 IS NOT NULL)::INT + (v_b3 IS NOT NULL)::INT
          + (v_c1 IS NOT NULL)::INT + (v_c2 IS NOT NULL)::INT + (v_c3 IS NOT NULL)::INT AS INTEGER) AS readings
  FROM {IMPORT_BATCH} WHERE len(errors) = 0
