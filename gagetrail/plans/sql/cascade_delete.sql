WITH g AS (SELECT id FROM gage_registry WHERE id IN (SELECT gage_id FROM gage_removals)),
     e AS (SELECT id FROM calibration_events WHERE gage_id IN (SELECT id FROM g)),
     r AS (SELECT id FROM calibration_readings WHERE calibration_id IN (SELECT id FROM e))
SELECT 'gage_registry' AS table_name, id FROM g
UNION ALL SELECT 'calibration_events', id FROM e
UNION ALL SELECT 'calibration_readings', id FROM r
