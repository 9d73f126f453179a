(SELECT record_id, serial_number, nominal, trial, value FROM (
   SELECT record_id, serial_number, '0.010' AS nominal, 1 AS trial, nom_0_010_1 AS value FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.010', 2, nom_0_010_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.010', 3, nom_0_010_3 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '2.5', 1, nom_2_5_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '2.5', 2, nom_2_5_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '2.5', 3, nom_2_5_3 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '10.0', 1, nom_10_0_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '10.0', 2, nom_10_0_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '10.0', 3, nom_10_0_3 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.002', 1, nom_0_002_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.002', 2, nom_0_002_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.011', 1, nom_0_011_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '0.020', 2, nom_0_020_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '-1.5', 1, nom_neg1_5_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, '-1.5', 2, nom_neg1_5_2 FROM trial_records
   UNION ALL SELECT record_id, serial_number, 'a', 1, nom_a_1 FROM trial_records
   UNION ALL SELECT record_id, serial_number, 'a', 2, nom_a_2 FROM trial_records))
