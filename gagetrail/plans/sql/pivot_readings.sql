SELECT * FROM {PIVOT}
