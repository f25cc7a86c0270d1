"""Seeded random values that depend only on (seed, id).

``rand(seed)`` depends on the partition a row lands in, so it changes with
the partition count and between batch and stream reads.  A 64-bit hash of the
seed and the id does not: the same arguments give the same value everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_below(seed: int, id_col: Column, bound: int) -> Column:
    """An int in ``[0, bound)``, uniform over ids, fixed by ``seed`` and the id."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), id_col), F.lit(bound)).cast("int")
