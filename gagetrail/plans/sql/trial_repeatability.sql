WITH per_record AS (
  SELECT r.operator, t.record_id, t.nominal, count(*) AS n, var_pop(t.value) * count(*) AS spread
    FROM {TRIALS} t JOIN trial_records r USING (record_id)
   WHERE isfinite(t.value)
   GROUP BY ALL HAVING count(*) >= 2)
SELECT operator, nominal, count(*) AS records, CAST(sum(n) AS BIGINT) AS trials,
       round(sqrt(sum(spread) / (sum(n) - count(*))), 9) AS repeatability
  FROM per_record GROUP BY operator, nominal
