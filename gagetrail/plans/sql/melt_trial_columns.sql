SELECT record_id, nominal, CAST(trial AS INTEGER) AS trial, value FROM {TRIALS}
