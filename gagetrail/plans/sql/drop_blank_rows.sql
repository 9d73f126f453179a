SELECT _file, sheet, _row, CAST(len(cells) AS INTEGER) AS cells FROM sheet_cells
 WHERE _row > 1 AND len(list_filter(range(1, len(cells) + 1),
         lambda i: cells[i] IS NOT NULL AND (kinds[i] IN ('number', 'datetime') OR trim(cells[i], {WS}) <> ''))) > 0
