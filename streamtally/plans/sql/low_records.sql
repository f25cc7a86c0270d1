-- Records with a zero or negative value.
SELECT seq, source_task, emit_ts, value FROM int_records WHERE value <= 0
