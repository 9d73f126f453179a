SELECT _file, _row, serial_number, raw_date, errors FROM {IMPORT_BATCH} WHERE len(errors) > 0
