"""Running streaming queries to the end of their available input.

Jobs run with ``trigger(availableNow=True)``: every run reads what has landed
since the last committed offset, in micro-batches, then stops.  Run it again
with the same checkpoint and it continues where it stopped, which is how
a scheduled stream job and a restart both work.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamTimeout(RuntimeError):
    """A run did not finish within its time limit."""


def run_available(writer: DataStreamWriter, checkpoint: str,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Start the query on all input available now and wait for it to finish,
    however long that takes unless a time limit is given."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise StreamTimeout(f"stream did not finish within {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
    return query
