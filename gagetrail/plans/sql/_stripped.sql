(SELECT _file, _row,
        trim(gage_type, {WS}) AS gage_type, trim(sn_gage_used_to_cal, {WS}) AS sn_gage_used_to_cal,
        trim(graduation, {WS}) AS graduation, trim("procedure", {WS}) AS "procedure",
        trim(procedure_number, {WS}) AS procedure_number, trim(date_calibrated, {WS}) AS raw_date,
        trim(serial_number, {WS}) AS serial_number, trim(manufacturer, {WS}) AS manufacturer,
        trim(model_number, {WS}) AS model_number, trim(calibrated_by, {WS}) AS calibrated_by,
        trim(checkpoint_a_value, {WS}) AS checkpoint_a_value, trim(checkpoint_b_value, {WS}) AS checkpoint_b_value,
        trim(checkpoint_c_value, {WS}) AS checkpoint_c_value,
        COALESCE(NULLIF(trim(status, {WS}), ''), 'READY') AS status, trim(notes, {WS}) AS notes,
        trim(a1, {WS}) AS t_a1, trim(a2, {WS}) AS t_a2, trim(a3, {WS}) AS t_a3,
        trim(b1, {WS}) AS t_b1, trim(b2, {WS}) AS t_b2, trim(b3, {WS}) AS t_b3,
        trim(c1, {WS}) AS t_c1, trim(c2, {WS}) AS t_c2, trim(c3, {WS}) AS t_c3,
        trim(date_calibrated, {WS}) AS d
   FROM {KEYED})
