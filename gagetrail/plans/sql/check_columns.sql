SELECT _file, _row, errors FROM {IMPORT_BATCH}
