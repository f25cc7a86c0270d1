"""Event records and their text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text form of an event record: name quoted, then age, flag and time;
# a null member prints as null.
EVENT_FORMAT = "MyEvent{name='%s', age=%s, isSpecial=%s, timestamp=%s}"


def event_text(name: str = "name", age: str = "age", special: str = "is_special",
               ts: str = "ts_ms") -> Column:
    """Render an event as text; ``format_string`` prints a null as null."""
    return F.format_string(EVENT_FORMAT, F.col(name), F.col(age), F.col(special), F.col(ts))
