SELECT _row, serial_number, errors FROM {PAYLOAD_VERDICTS} WHERE len(errors) > 0
