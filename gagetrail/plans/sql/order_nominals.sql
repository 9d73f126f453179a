SELECT t.record_id, t.nominal, CAST(r.position AS INTEGER) AS position
  FROM (SELECT DISTINCT record_id, nominal FROM {TRIALS}) t
  JOIN (SELECT nominal, row_number() OVER (
          ORDER BY CASE WHEN regexp_full_match(nominal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 0 ELSE 1 END,
                   CASE WHEN regexp_full_match(nominal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nominal AS DOUBLE) END,
                   nominal) AS position
          FROM (SELECT DISTINCT nominal FROM {TRIALS})) r USING (nominal)
