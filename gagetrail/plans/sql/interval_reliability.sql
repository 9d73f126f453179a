WITH judged AS (
  SELECT e.gage_id, e.date_calibrated AS d,
         bool_or(abs(r.value) > CASE r.checkpoint WHEN 'A' THEN 0.0005 WHEN 'B' THEN 0.0006 ELSE 0.0007 END) AS bad
    FROM calibration_events e JOIN calibration_readings r ON r.calibration_id = e.id
   WHERE r.value IS NOT NULL AND r.checkpoint IN ('A', 'B', 'C') GROUP BY e.id, e.gage_id, e.date_calibrated),
dated AS (
  SELECT j.*, g.gage_type, (SELECT max(p.date_calibrated) FROM calibration_events p WHERE p.gage_id = j.gage_id AND p.date_calibrated < j.d) AS prev
    FROM judged j JOIN gage_registry g ON g.id = j.gage_id)
SELECT gage_type,
       CAST((SELECT max(n) FROM range(0, 1200) t(n) WHERE CAST(prev + n * INTERVAL 1 MONTH AS DATE) <= d) AS INTEGER) AS months,
       count(*) AS events, count(*) FILTER (WHERE bad) AS out_of_range
  FROM dated WHERE prev IS NOT NULL GROUP BY ALL
