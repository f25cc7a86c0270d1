-- Every integer record unchanged.
SELECT seq, source_task, emit_ts, value FROM int_records
