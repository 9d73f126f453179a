WITH ev AS (SELECT _row, CAST(pos AS INTEGER) AS event_pos, history[pos].readings AS r
              FROM (SELECT _row, history, unnest(range(1, len(history) + 1)) AS pos FROM history_payloads WHERE len(history) > 0)),
     lists AS (SELECT _row, event_pos, 'A' AS checkpoint, r.A AS vals FROM ev WHERE r IS NOT NULL
               UNION ALL SELECT _row, event_pos, 'B', r.B FROM ev WHERE r IS NOT NULL
               UNION ALL SELECT _row, event_pos, 'C', r.C FROM ev WHERE r IS NOT NULL)
SELECT _row, event_pos, checkpoint, CAST(i AS INTEGER) AS reading_number, vals[i] AS value
  FROM (SELECT *, unnest(range(1, len(vals) + 1)) AS i FROM lists WHERE vals IS NOT NULL)
 WHERE vals[i] IS NOT NULL
