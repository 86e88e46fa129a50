"""Parsing rules for feed field texts.

The feeds are free text.  These expressions turn one field into a typed value
or null, never failing the job: a value that does not follow the rule becomes
null and the caller decides what a null means (reject, blank, orphan).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the CSV loader reads as missing values (pandas' default
# na_values); matched exactly and case-sensitively against the whole field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# An integer id: optional sign, digits, optional fraction (truncated).
_ID_PATTERN = r"\A([+-]?)([0-9]+)(\.[0-9]*)?\z"

# YYYY-MM-DDTHH:MM:SSZ with one- or two-digit parts after the year and the
# T and Z in either case; nothing else around it.
_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]\z"
)

# The same with a space for the T, a fraction, and no zone or an offset in place of the Z.
_READABLE_PATTERN = (
    r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[Tt ]([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?:\.[0-9]+)?"
    r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?\z"
)


def null_if_token(field: Column) -> Column:
    """The field, or null when its whole text is one of ``NULL_TOKENS``."""
    return F.when(field.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(field)


def parse_feed_id(text: Column) -> Column:
    """Parse an id: trim ASCII spaces, accept ``[+-]digits[.digits]``, truncate
    toward zero; null when the text does not match or does not fit 64 bits.

    One pattern match validates the text; the integer part before the point
    is then cast, which also rejects values outside 64 bits.
    """
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(
        trimmed.rlike(_ID_PATTERN),
        F.substring_index(trimmed, ".", 1).try_cast("bigint"),
    )


def parse_feed_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` strictly into a zone-less timestamp.

    One- or two-digit month, day, hour, minute and second are accepted, as are
    a lower-case ``t`` and ``z``.  Year 0000, impossible dates, hour 24, minute
    or second 60, fractions, offsets and surrounding spaces give null.  The
    value never depends on the session time zone.

    One pattern match validates the shape; the six numbers are then split
    out on the separators and a real calendar date is left to
    ``try_make_timestamp_ntz``.
    """
    body = F.substring(text, F.lit(1), F.length(text) - 1)
    parts = F.split(body, "[-:Tt]")
    year, month, day, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    in_range = (year > 0) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_readable_timestamp(text: Column) -> Column:
    """Parse a time that people can read without doubt, also where the feed's one format is missed.

    Spaces and commas around it are ignored.  Date and time are as in
    :func:`parse_feed_timestamp`, joined by ``T`` or a space; a fraction of a second is
    dropped; ``Z`` may be missing or be an offset such as ``+02:00``, which is converted to UTC.
    """
    trimmed = trim_chars(text)
    part = lambda i: F.regexp_extract(trimmed, _READABLE_PATTERN, i)
    local = parse_feed_timestamp(F.concat(part(1), F.lit("T"), part(2), F.lit("Z")))
    minutes = F.coalesce(part(4).try_cast("int"), F.lit(0)) * 60 + F.coalesce(part(5).try_cast("int"), F.lit(0))
    ahead = F.when(part(3) == "-", -minutes).otherwise(minutes)
    other = F.when(trimmed.rlike(_READABLE_PATTERN), F.timestamp_add("MINUTE", -ahead, local))
    # Nearly all times have the feed's own form, which is cheaper to read.
    return F.coalesce(parse_feed_timestamp(text), other)


def coerce_timestamp(text: Column) -> Column:
    """Read stored timestamp text leniently as a zone-less timestamp; null when it does not parse.

    Unlike :func:`parse_feed_timestamp`, which enforces the feed's one
    format, this accepts any form Spark reads as a timestamp (for example
    ``2021-05-30 05:43:46`` or ``2021-05-30``), for text written by other
    systems.
    """
    return text.try_cast("timestamp_ntz")


def trim_chars(text: Column, chars: str = " ,") -> Column:
    """Strip the given characters from both ends of the text."""
    return F.btrim(text.cast("string"), F.lit(chars))


def format_timestamp(ts: Column) -> Column:
    """Render a whole-second timestamp as ``YYYY-MM-DD HH:MM:SS``.

    Built from the date parts, so no time-zone rule can shift the value."""
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.second(ts),
    ))
