WITH firsts AS (SELECT DISTINCT nominal FROM {TRIALS} WHERE trial = 1),
     pos AS (SELECT nominal, row_number() OVER (
               ORDER BY CASE WHEN regexp_full_match(nominal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 0 ELSE 1 END,
                        CASE WHEN regexp_full_match(nominal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nominal AS DOUBLE) END,
                        nominal) AS position FROM firsts)
SELECT t.record_id, t.serial_number, t.nominal,
       max(CASE WHEN trial = 1 THEN value END) AS trial_1,
       max(CASE WHEN trial = 2 THEN value END) AS trial_2,
       max(CASE WHEN trial = 3 THEN value END) AS trial_3,
       CAST(any_value(p.position) AS INTEGER) AS position
  FROM {TRIALS} t JOIN pos p USING (nominal)
 GROUP BY t.record_id, t.serial_number, t.nominal
