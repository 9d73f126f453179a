(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY _file DESC, _row DESC) AS rn
     FROM {SYNC_BATCH} WHERE len(errors) = 0) WHERE rn = 1)
