SELECT _file, _row, checkpoint, CAST(reading_number AS INTEGER) AS reading_number, value
  FROM {READINGS_LONG} r
 WHERE len(list_filter(errors, lambda e: e LIKE '__:%' AND e NOT LIKE 'date%')) = 0
