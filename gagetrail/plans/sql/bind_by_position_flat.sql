WITH w AS (SELECT _file, sheet, max(len(cells)) AS width FROM sheet_cells WHERE sheet = 'MAIN_INPUT' GROUP BY 1, 2)
SELECT c._file, c._row, cells[1] AS gage_type, cells[2] AS sn_gage_used_to_cal, cells[3] AS graduation,
       cells[4] AS procedure_name, cells[5] AS procedure_number, cells[6] AS date_calibrated,
       cells[7] AS serial_number, cells[8] AS manufacturer, cells[9] AS model_number, cells[10] AS calibrated_by,
       cells[11] AS checkpoint_a_value, cells[15] AS checkpoint_b_value, cells[19] AS checkpoint_c_value,
       cells[23] AS status, cells[24] AS notes,
       [kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], kinds[6], kinds[7], kinds[8], kinds[9], kinds[10],
        kinds[11], kinds[15], kinds[19], kinds[23], kinds[24]] AS _kinds
  FROM sheet_cells c JOIN w USING (_file, sheet)
 WHERE c.sheet = 'MAIN_INPUT' AND w.width >= 24 AND c._row > 1 AND len(c.cells) >= 7
