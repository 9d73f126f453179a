(SELECT DISTINCT ON (_file, _row) *
   FROM calibration_rows
  WHERE serial_number IS NOT NULL AND serial_number <> '')
