SELECT _row, CAST(pos AS INTEGER) AS event_pos, serial_number, sn_gage_used_to_cal,
       checkpoints.A AS checkpoint_a_value, checkpoints.B AS checkpoint_b_value, checkpoints.C AS checkpoint_c_value,
       history[pos].date AS date, history[pos].by AS "by", history[pos].status AS status, history[pos].notes AS notes
  FROM (SELECT *, unnest(range(1, len(history) + 1)) AS pos FROM history_payloads WHERE len(history) > 0)
