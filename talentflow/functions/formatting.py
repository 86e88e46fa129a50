"""Fixed-width text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(value: Column, width: int) -> Column:
    """Left-align ``value`` in at least ``width`` characters; never truncates.

    ``rpad`` would cut longer values, so pad with the difference instead.
    Width is counted in Unicode code points.
    """
    text = value.cast("string")
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))))
