SELECT _row, serial_number, CAST(len(history) AS INTEGER) AS events FROM history_payloads WHERE len(history) > 0
