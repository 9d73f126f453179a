(SELECT _row, any_value(serial_number) AS serial_number,
        list_sort(list_distinct(list_filter([
          CASE WHEN bool_or(raw_serial IS NULL) THEN 'serial_number:null' END,
          CASE WHEN bool_or(entry_date IS NULL) THEN 'history.date:invalid' END,
          CASE WHEN bool_or(len(list_filter(vals, lambda v: v IS NOT NULL AND NOT regexp_full_match(v, '{NUM}'))) > 0) THEN 'reading:not_numeric' END,
          CASE WHEN bool_or(len(list_filter(vals, lambda v: v IS NOT NULL AND regexp_full_match(v, '{NUM}') AND TRY_CAST(v AS DECIMAL(10,5)) IS NULL)) > 0) THEN 'reading:overflow' END,
          CASE WHEN bool_or(length(serial_number) > 50) THEN 'serial_number:too_long' END,
          CASE WHEN bool_or(length(gage_type) > 100) THEN 'gage_type:too_long' END,
          CASE WHEN bool_or(length(manufacturer) > 100) THEN 'manufacturer:too_long' END,
          CASE WHEN bool_or(length(model_number) > 100) THEN 'model_number:too_long' END,
          CASE WHEN bool_or(length(graduation) > 20) THEN 'graduation:too_long' END,
          CASE WHEN bool_or(length("procedure") > 50) THEN 'procedure:too_long' END,
          CASE WHEN bool_or(length(procedure_number) > 50) THEN 'procedure_number:too_long' END,
          CASE WHEN bool_or(length(sn_gage_used_to_cal) > 50) THEN 'sn_gage_used_to_cal:too_long' END,
          CASE WHEN bool_or(length(checkpoint_a_value) > 20) THEN 'checkpoint_a_value:too_long' END,
          CASE WHEN bool_or(length(checkpoint_b_value) > 20) THEN 'checkpoint_b_value:too_long' END,
          CASE WHEN bool_or(length(checkpoint_c_value) > 20) THEN 'checkpoint_c_value:too_long' END,
          CASE WHEN bool_or(length(calibrated_by) > 50) THEN 'calibrated_by:too_long' END,
          CASE WHEN bool_or(length(status) > 20) THEN 'status:too_long' END
        ], lambda x: x IS NOT NULL))) AS errors
   FROM (SELECT *,
                CASE WHEN regexp_full_match(d, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01]| [1-9])/[0-9]{4}')
                      AND CAST(split_part(d, '/', 3) AS INT) >= 1
                     THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(d, '/', 3) AS INT),
                          CAST(split_part(d, '/', 1) AS INT), CAST(trim(split_part(d, '/', 2)) AS INT)) AS DATE) END AS entry_date
           FROM {PAYLOAD_EVENTS})
  GROUP BY _row)
