SELECT _file, _row,
       trim(gage_type, {WS}) AS gage_type, trim(sn_gage_used_to_cal, {WS}) AS sn_gage_used_to_cal,
       trim(graduation, {WS}) AS graduation, trim("procedure", {WS}) AS "procedure",
       trim(procedure_number, {WS}) AS procedure_number, trim(date_calibrated, {WS}) AS date_calibrated,
       trim(serial_number, {WS}) AS serial_number, trim(manufacturer, {WS}) AS manufacturer,
       trim(model_number, {WS}) AS model_number, trim(calibrated_by, {WS}) AS calibrated_by,
       trim(checkpoint_a_value, {WS}) AS checkpoint_a_value,
       trim(a1, {WS}) AS a1, trim(a2, {WS}) AS a2, trim(a3, {WS}) AS a3,
       trim(checkpoint_b_value, {WS}) AS checkpoint_b_value,
       trim(b1, {WS}) AS b1, trim(b2, {WS}) AS b2, trim(b3, {WS}) AS b3,
       trim(checkpoint_c_value, {WS}) AS checkpoint_c_value,
       trim(c1, {WS}) AS c1, trim(c2, {WS}) AS c2, trim(c3, {WS}) AS c3,
       trim(status, {WS}) AS status, trim(notes, {WS}) AS notes
  FROM {KEYED}
