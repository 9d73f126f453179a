SELECT 'calibration_events' AS child, c.id, c.gage_id AS parent_id FROM calibration_events c
 WHERE c.gage_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gage_registry g WHERE g.id = c.gage_id)
UNION ALL
SELECT 'calibration_readings', r.id, r.calibration_id FROM calibration_readings r
 WHERE r.calibration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calibration_events c WHERE c.id = r.calibration_id)
