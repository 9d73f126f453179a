SELECT _file, _row, checkpoint, CAST(reading_number AS INTEGER) AS reading_number, value
  FROM {READINGS_LONG} WHERE len(errors) = 0
