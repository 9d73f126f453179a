WITH dated AS (SELECT DISTINCT e.gage_id, e.date_calibrated AS d FROM calibration_events e JOIN gage_registry g ON g.id = e.gage_id),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
spans AS (SELECT gage_id, d, lead(d) OVER (PARTITION BY gage_id ORDER BY d) AS next_d FROM dated),
states AS (
  SELECT day, count(*) AS calibrated, count(*) FILTER (WHERE CAST(d + INTERVAL 12 MONTH AS DATE) <= day) AS due
    FROM days JOIN spans ON d <= day AND (next_d IS NULL OR next_d > day) GROUP BY day)
SELECT day, (SELECT count(*) FROM gage_registry) - calibrated AS uncalibrated, due, calibrated - due AS up_to_date FROM states
