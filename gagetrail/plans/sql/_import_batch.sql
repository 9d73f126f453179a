(SELECT *,
        list_sort(list_filter([
          CASE WHEN import_date IS NULL THEN 'date_calibrated:missing' END,
          CASE WHEN t_a1 IS NOT NULL AND v_a1 IS NULL THEN CASE WHEN regexp_full_match(t_a1, '{NUM}') THEN 'a1:overflow' ELSE 'a1:not_numeric' END END,
          CASE WHEN t_a2 IS NOT NULL AND v_a2 IS NULL THEN CASE WHEN regexp_full_match(t_a2, '{NUM}') THEN 'a2:overflow' ELSE 'a2:not_numeric' END END,
          CASE WHEN t_a3 IS NOT NULL AND v_a3 IS NULL THEN CASE WHEN regexp_full_match(t_a3, '{NUM}') THEN 'a3:overflow' ELSE 'a3:not_numeric' END END,
          CASE WHEN t_b1 IS NOT NULL AND v_b1 IS NULL THEN CASE WHEN regexp_full_match(t_b1, '{NUM}') THEN 'b1:overflow' ELSE 'b1:not_numeric' END END,
          CASE WHEN t_b2 IS NOT NULL AND v_b2 IS NULL THEN CASE WHEN regexp_full_match(t_b2, '{NUM}') THEN 'b2:overflow' ELSE 'b2:not_numeric' END END,
          CASE WHEN t_b3 IS NOT NULL AND v_b3 IS NULL THEN CASE WHEN regexp_full_match(t_b3, '{NUM}') THEN 'b3:overflow' ELSE 'b3:not_numeric' END END,
          CASE WHEN t_c1 IS NOT NULL AND v_c1 IS NULL THEN CASE WHEN regexp_full_match(t_c1, '{NUM}') THEN 'c1:overflow' ELSE 'c1:not_numeric' END END,
          CASE WHEN t_c2 IS NOT NULL AND v_c2 IS NULL THEN CASE WHEN regexp_full_match(t_c2, '{NUM}') THEN 'c2:overflow' ELSE 'c2:not_numeric' END END,
          CASE WHEN t_c3 IS NOT NULL AND v_c3 IS NULL THEN CASE WHEN regexp_full_match(t_c3, '{NUM}') THEN 'c3:overflow' ELSE 'c3:not_numeric' END END,
          CASE WHEN length(serial_number) > 50 THEN 'serial_number:too_long' END,
          CASE WHEN length("procedure") > 50 THEN 'procedure:too_long' END,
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
   FROM (SELECT *,
                COALESCE(f_mdy_slash, f_ymd, f_mdy_dash) AS import_date,
                CASE WHEN regexp_full_match(t_a1, '{NUM}') THEN TRY_CAST(t_a1 AS DECIMAL(10,5)) END AS v_a1,
                CASE WHEN regexp_full_match(t_a2, '{NUM}') THEN TRY_CAST(t_a2 AS DECIMAL(10,5)) END AS v_a2,
                CASE WHEN regexp_full_match(t_a3, '{NUM}') THEN TRY_CAST(t_a3 AS DECIMAL(10,5)) END AS v_a3,
                CASE WHEN regexp_full_match(t_b1, '{NUM}') THEN TRY_CAST(t_b1 AS DECIMAL(10,5)) END AS v_b1,
                CASE WHEN regexp_full_match(t_b2, '{NUM}') THEN TRY_CAST(t_b2 AS DECIMAL(10,5)) END AS v_b2,
                CASE WHEN regexp_full_match(t_b3, '{NUM}') THEN TRY_CAST(t_b3 AS DECIMAL(10,5)) END AS v_b3,
                CASE WHEN regexp_full_match(t_c1, '{NUM}') THEN TRY_CAST(t_c1 AS DECIMAL(10,5)) END AS v_c1,
                CASE WHEN regexp_full_match(t_c2, '{NUM}') THEN TRY_CAST(t_c2 AS DECIMAL(10,5)) END AS v_c2,
                CASE WHEN regexp_full_match(t_c3, '{NUM}') THEN TRY_CAST(t_c3 AS DECIMAL(10,5)) END AS v_c3
           FROM {DATED}))
