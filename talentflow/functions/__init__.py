"""Column expressions shared by the loaders and the reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from talentflow.functions.parsing import (
    NULL_TOKENS,
    coerce_timestamp,
    format_timestamp,
    null_if_token,
    parse_feed_id,
    parse_feed_timestamp,
    trim_chars,
)
from talentflow.functions.formatting import pad_right
from talentflow.functions.dates import year_bounds, year_range, quarter_of

__all__ = [
    "NULL_TOKENS",
    "coerce_timestamp",
    "format_timestamp",
    "null_if_token",
    "parse_feed_id",
    "parse_feed_timestamp",
    "trim_chars",
    "pad_right",
    "year_bounds",
    "year_range",
    "quarter_of",
]
