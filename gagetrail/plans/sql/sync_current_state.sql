WITH l AS (SELECT * FROM {SYNC_LAST}),
     kept AS (SELECT c.* FROM current_gages c WHERE c.serial_number IS NULL
                 OR c.serial_number NOT IN (SELECT serial_number FROM l)),
     upd AS (SELECT c.id, l.serial_number, l.gage_type, l.manufacturer, l.model_number, l.graduation, l.procedure_name,
                    l.procedure_number, l.sn_gage_used_to_cal, l.date_calibrated, l.calibrated_by, l.checkpoint_a_value,
                    l.checkpoint_b_value, l.checkpoint_c_value, l.status, l.notes, TIMESTAMP '2027-01-01 00:00:00' AS updated_at
               FROM l JOIN current_gages c ON c.serial_number = l.serial_number),
     ins AS (SELECT (SELECT COALESCE(max(id), 0) FROM current_gages) + row_number() OVER (ORDER BY l.serial_number) AS id,
                    l.serial_number, l.gage_type, l.manufacturer, l.model_number, l.graduation, l.procedure_name,
                    l.procedure_number, l.sn_gage_used_to_cal, l.date_calibrated, l.calibrated_by, l.checkpoint_a_value,
                    l.checkpoint_b_value, l.checkpoint_c_value, l.status, l.notes, TIMESTAMP '2027-01-01 00:00:00' AS updated_at
               FROM l WHERE l.serial_number NOT IN (SELECT serial_number FROM current_gages WHERE serial_number IS NOT NULL))
SELECT * FROM kept UNION ALL SELECT * FROM upd UNION ALL SELECT * FROM ins
