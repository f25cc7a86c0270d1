"""Text expressions: the single-space tokenizer and text renderings.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Split a line at every single space (U+0020), dropping trailing empty tokens.

    Leading and inner empty tokens stay ('a  b' gives 'a', '', 'b'; ' a' gives
    '', 'a'); an empty line gives one empty token; a line of spaces only gives
    none; a null line gives null, which explodes to no rows.  Tabs, CR and LF
    are ordinary characters.  Spark's ``rtrim`` strips only U+0020, and a line
    without trailing spaces has no trailing empty tokens after ``split``.
    """
    s = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(s)
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def pair_text(a: Column, b: Column) -> Column:
    """Render a pair as '(a,b)', a null member as the text null."""
    return F.concat(F.lit("("), F.coalesce(a.cast("string"), F.lit("null")), F.lit(","),
                    F.coalesce(b.cast("string"), F.lit("null")), F.lit(")"))


def value_text(v: Column) -> Column:
    """Render a number in decimal, a null as the text null."""
    return F.coalesce(v.cast("string"), F.lit("null"))
