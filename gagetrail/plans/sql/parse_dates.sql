SELECT k._file, k._row, k.date_calibrated AS raw,
       COALESCE(f_mdy_slash, f_ymd, f_mdy_dash) AS import_date,
       COALESCE(f_mdy_slash, f_ymd, f_mdy_dash, f_mdy_short) AS sync_date,
       f_mdy_slash AS entry_date
  FROM {KEYED} k JOIN {DATED} p ON k._file = p._file AND k._row = p._row
