WITH ev AS (SELECT _row, _file, pos, history[pos] AS e
              FROM (SELECT _row, _file, history, unnest(range(1, len(history) + 1)) AS pos
                      FROM history_payloads WHERE len(history) > 0))
SELECT 'entry' AS source, _row AS id, _file, CAST(pos AS INTEGER) AS event_pos,
       COALESCE(NULLIF(trim(e.status, {WS}), ''), 'PASSED') AS status,
       list_transform(e.readings.A, lambda x: CASE WHEN x IS NULL THEN NULL WHEN trim(x, {WS}) = '' THEN '0' ELSE trim(x, {WS}) END) AS a,
       list_transform(e.readings.B, lambda x: CASE WHEN x IS NULL THEN NULL WHEN trim(x, {WS}) = '' THEN '0' ELSE trim(x, {WS}) END) AS b,
       list_transform(e.readings.C, lambda x: CASE WHEN x IS NULL THEN NULL WHEN trim(x, {WS}) = '' THEN '0' ELSE trim(x, {WS}) END) AS c
  FROM ev
UNION ALL
SELECT 'sheet', _row, _file, NULL, COALESCE(NULLIF(trim(status, {WS}), ''), 'READY'), NULL, NULL, NULL FROM {KEYED}
