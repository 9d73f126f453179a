SELECT e._row, e.event_pos, e.serial_number, e.sn_gage_used_to_cal,
       CASE WHEN regexp_full_match(e.d, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01]| [1-9])/[0-9]{4}')
            THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(e.d, '/', 3) AS INT),
                 CAST(split_part(e.d, '/', 1) AS INT), CAST(trim(split_part(e.d, '/', 2)) AS INT)) AS DATE) END AS date_calibrated,
       e.calibrated_by, e.checkpoint_a_value, e.checkpoint_b_value, e.checkpoint_c_value, e.status, e.notes,
       CAST(len(list_filter(e.vals, lambda v: v IS NOT NULL)) AS INTEGER) AS readings
  FROM {PAYLOAD_EVENTS} e JOIN {PAYLOAD_VERDICTS} v ON v._row = e._row
 WHERE len(v.errors) = 0
