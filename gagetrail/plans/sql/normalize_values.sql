SELECT _file, sheet, _row, CAST(i - 1 AS INTEGER) AS position,
       CASE WHEN cells[i] IS NULL THEN NULL
            WHEN kinds[i] = 'datetime' THEN
              CASE WHEN microsecond(TRY_CAST(cells[i] AS TIMESTAMP)) % 1000000 = 0
                   THEN strftime(TRY_CAST(cells[i] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                   ELSE strftime(TRY_CAST(cells[i] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') END
            WHEN kinds[i] = 'number' THEN cells[i]
            ELSE NULLIF(trim(cells[i], {WS}), '') END AS value
  FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM sheet_cells)
