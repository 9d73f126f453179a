WITH points AS (
  SELECT g.gage_type, r.checkpoint, e.date_calibrated AS d, CAST(r.value AS DOUBLE) AS v
    FROM calibration_readings r JOIN calibration_events e ON e.id = r.calibration_id JOIN gage_registry g ON g.id = e.gage_id
   WHERE r.value IS NOT NULL AND r.checkpoint IN ('A', 'B', 'C')),
centred AS (SELECT *, v - avg(v) OVER (PARTITION BY gage_type, checkpoint) AS c FROM points),
days AS (SELECT gage_type, checkpoint, d, count(*) AS n, sum(v) AS s, sum(c) AS cs, sum(c * c) AS css FROM centred GROUP BY ALL),
splits AS (
  SELECT gage_type, checkpoint, d, sum(n) OVER before AS n1, sum(s) OVER before AS s1, sum(cs) OVER before AS c1,
         sum(n) OVER whole AS n, sum(s) OVER whole AS s, sum(css) OVER whole AS t
    FROM days WINDOW whole AS (PARTITION BY gage_type, checkpoint),
         before AS (PARTITION BY gage_type, checkpoint ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
rated AS (SELECT *, c1 * c1 / n1 + c1 * c1 / (n - n1) AS gain FROM splits WHERE n1 IS NOT NULL),
best AS (SELECT *, max(gain) OVER (PARTITION BY gage_type, checkpoint) AS most FROM rated)
SELECT gage_type, checkpoint, CAST(n AS BIGINT) AS readings, d AS shift_date, round(s1 / n1, 9) AS mean_before,
       round((s - s1) / (n - n1), 9) AS mean_after, round(CASE WHEN t > 0 THEN gain / t ELSE 0 END, 9) AS explained
  FROM best WHERE gain >= most - 1e-9 * t
QUALIFY row_number() OVER (PARTITION BY gage_type, checkpoint ORDER BY d) = 1
