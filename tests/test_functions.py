"""Parsing and formatting expressions on hand-picked cases."""

import datetime as dt

from pyspark.sql import functions as F

from talentflow.functions import (
    coerce_timestamp,
    format_timestamp,
    null_if_token,
    pad_right,
    parse_feed_id,
    parse_feed_timestamp,
    trim_chars,
)


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_timestamps(spark):
    good = {
        "2021-05-30T05:43:46Z": dt.datetime(2021, 5, 30, 5, 43, 46),
        "2021-05-30t05:43:46z": dt.datetime(2021, 5, 30, 5, 43, 46),
        "2021-5-3T5:4:6Z": dt.datetime(2021, 5, 3, 5, 4, 6),
        "2020-02-29T23:59:59Z": dt.datetime(2020, 2, 29, 23, 59, 59),
    }
    bad = [
        "2021-02-30T00:00:00Z",
        "2021-05-30T24:00:00Z",
        "2021-05-30T05:60:00Z",
        "2021-05-30T05:43:60Z",
        "0000-01-01T00:00:00Z",
        "2021-05-30 05:43:46",
        "2021-05-30T05:43:46.1Z",
        "2021-05-30T05:43:46+00:00",
        " 2021-05-30T05:43:46Z",
        "2021-05-30T05:43:46Z ",
        "2021-13-01T00:00:00Z",
        "21-05-30T05:43:46Z",
        "",
        None,
    ]
    assert _eval(spark, list(good), parse_feed_timestamp) == list(good.values())
    assert _eval(spark, bad, parse_feed_timestamp) == [None] * len(bad)


def test_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _eval(spark, ["2021-03-14T02:30:00Z"], parse_feed_timestamp) == [dt.datetime(2021, 3, 14, 2, 30)]
        ts = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30),)], "t timestamp_ntz")
        assert ts.select(format_timestamp(F.col("t"))).first()[0] == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ids(spark):
    cases = {
        "7": 7, "7.0": 7, "7.9": 7, " 7 ": 7, "+7": 7, "-7.9": -7, "007": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None, "abc": None, "": None, "7a": None, ".5": None,
        "#12": None, "1e3": None, "\t7": None, None: None,
        "12\n": None, "12\r": None, "7.5\n": None,
    }
    assert _eval(spark, list(cases), parse_feed_id) == list(cases.values())


def test_null_tokens(spark):
    tokens = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "#N/A", "<NA>", "n/a", "-nan", "1.#QNAN"]
    kept = ["None", "na", "Null ", " NA", "x"]
    assert _eval(spark, tokens, null_if_token) == [None] * len(tokens)
    assert _eval(spark, kept, null_if_token) == kept


def test_trim_and_pad(spark):
    assert _eval(spark, [" ,2021-05-30T05:43:46Z, ", ",,", None], trim_chars) == [
        "2021-05-30T05:43:46Z",
        "",
        None,
    ]
    long = "x" * 30
    assert _eval(spark, ["ab", long, "é"], lambda c: pad_right(c, 5)) == ["ab   ", long, "é    "]


def test_coerce_timestamp(spark):
    values = ["2021-05-30 05:43:46", "2021-05-30", "not a time", None]
    assert _eval(spark, values, coerce_timestamp) == [
        dt.datetime(2021, 5, 30, 5, 43, 46),
        dt.datetime(2021, 5, 30),
        None,
        None,
    ]
