SELECT _file, _row, serial_number FROM {KEYED}
