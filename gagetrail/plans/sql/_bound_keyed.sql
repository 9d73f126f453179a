(SELECT s._file, s._row,
        cells[1] AS gage_type, cells[2] AS sn_gage_used_to_cal, cells[3] AS graduation, cells[4] AS "procedure",
        cells[5] AS procedure_number,
        CASE WHEN kinds[6] = 'datetime' THEN substr(cells[6], 1, 10) ELSE cells[6] END AS date_calibrated,
        cells[7] AS serial_number, cells[8] AS manufacturer, cells[9] AS model_number, cells[10] AS calibrated_by,
        cells[11] AS checkpoint_a_value, cells[12] AS a1, cells[13] AS a2, cells[14] AS a3,
        cells[15] AS checkpoint_b_value, cells[16] AS b1, cells[17] AS b2, cells[18] AS b3,
        cells[19] AS checkpoint_c_value, cells[20] AS c1, cells[21] AS c2, cells[22] AS c3,
        cells[23] AS status, cells[24] AS notes
   FROM sheet_cells s
   JOIN (SELECT folder,
                COALESCE(max(CASE WHEN file_name = 'calibration_template_v2.xlsx' THEN path END),
                         arg_min(CASE WHEN regexp_full_match(file_name, 'calibration_template_v2.*\.xlsx') THEN path END,
                                 CASE WHEN regexp_full_match(file_name, 'calibration_template_v2.*\.xlsx') THEN file_name END)) AS import_path
           FROM workbook_files GROUP BY folder) c ON s._file = c.import_path
   JOIN (SELECT _file, max(len(cells)) AS width FROM sheet_cells WHERE sheet = 'MAIN_INPUT' GROUP BY _file) w
     ON w._file = s._file
  WHERE s.sheet = 'MAIN_INPUT' AND w.width >= 24 AND s._row > 1
    AND cells[7] IS NOT NULL AND cells[7] <> ''
    AND NOT COALESCE(kinds[7] = 'number' AND TRY_CAST(cells[7] AS DOUBLE) = 0, false))
