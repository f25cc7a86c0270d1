"""streamtally: word counts, tumbling windows, count windows, watermarks,
side outputs, job-wide counters, and parallel sources and sinks, written as
PySpark DataFrame and Structured Streaming jobs.

Every operator is a function from DataFrame to DataFrame, so jobs compose with
``df.transform``.  Order and time are always explicit columns, never the
physical arrival order of rows, which keeps results repeatable at any
partitioning.
"""

import sys


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value.

    Stateful stream functions, user sinks and the Python stream source run in
    Python workers; shipping their code with the task means the workers need
    no installed copy of the package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
