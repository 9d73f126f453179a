(SELECT p._file, p._row, CAST(pos AS INTEGER) AS event_pos, p.serial_number AS raw_serial,
        trim(p.serial_number, {WS}) AS serial_number, trim(p.gage_type, {WS}) AS gage_type,
        trim(p.manufacturer, {WS}) AS manufacturer, trim(p.model_number, {WS}) AS model_number,
        trim(p.graduation, {WS}) AS graduation, trim(p."procedure", {WS}) AS "procedure",
        trim(p.procedure_number, {WS}) AS procedure_number, trim(p.sn_gage_used_to_cal, {WS}) AS sn_gage_used_to_cal,
        trim(p.checkpoints.A, {WS}) AS checkpoint_a_value, trim(p.checkpoints.B, {WS}) AS checkpoint_b_value,
        trim(p.checkpoints.C, {WS}) AS checkpoint_c_value,
        trim(p.history[pos].date, {WS}) AS d, trim(p.history[pos].by, {WS}) AS calibrated_by,
        COALESCE(NULLIF(trim(p.history[pos].status, {WS}), ''), 'PASSED') AS status,
        trim(p.history[pos].notes, {WS}) AS notes,
        list_transform(COALESCE(p.history[pos].readings.A, []) || COALESCE(p.history[pos].readings.B, [])
                       || COALESCE(p.history[pos].readings.C, []),
                       lambda x: CASE WHEN x IS NULL THEN NULL WHEN trim(x, {WS}) = '' THEN '0' ELSE trim(x, {WS}) END) AS vals
   FROM (SELECT *, unnest(range(1, len(history) + 1)) AS pos FROM history_payloads WHERE len(history) > 0) p)
