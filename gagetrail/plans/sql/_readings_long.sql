(SELECT _file, _row, errors, checkpoint, reading_number, value FROM (
   SELECT _file, _row, errors, 'A' AS checkpoint, 1 AS reading_number, v_a1 AS value FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'A', 2, v_a2 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'A', 3, v_a3 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'B', 1, v_b1 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'B', 2, v_b2 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'B', 3, v_b3 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'C', 1, v_c1 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'C', 2, v_c2 FROM {IMPORT_BATCH}
   UNION ALL SELECT _file, _row, errors, 'C', 3, v_c3 FROM {IMPORT_BATCH}) WHERE value IS NOT NULL)
