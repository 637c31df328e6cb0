"""Strict parsers: one accepted form each, NULL for everything else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.functions.parse import parse_date, parse_float, parse_integer, parse_timestamp


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"raw {dtype}")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_integers(spark):
    values = ["3", "-1", "007", "2147483647", "-2147483648", "2147483648", " 3", "3 ", "3.0", "x", "two", "+3", "", None, "1\n"]
    want = [3, -1, 7, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, parse_integer, values) == want


def test_money_as_float(spark):
    values = ["16777217", "12500.5", "0.1", "-3", "1,200", "2,250,000", "$500", "n/a", "12.", ".5", None]
    got = _one(spark, parse_float, values)
    assert got[0] == 16777216.0
    assert got[1] == 12500.5
    assert got[2] == pytest.approx(0.1, rel=1e-7)
    assert got[3] == -3.0
    assert got[4:] == [None] * 7


def test_dates(spark):
    values = ["2024/02/29", "2023/02/29", "2024/02/30", "2024/13/01", "2024-03-05", "2024/3/5", "05/03/2024", " 2024/03/05", None]
    want = [dt.date(2024, 2, 29)] + [None] * 8
    assert _one(spark, parse_date, values) == want


def test_timestamps_keep_wall_clock(spark):
    values = [
        "2024/06/14 05:22:42 PM",
        "2024/06/14 12:00:01 AM",
        "2024/06/14 12:00:01 PM",
        "2024/03/10 02:30:00 AM",
        "2024/06/14 13:05:22 PM",
        "2024/06/14 00:05:22 AM",
        "2024/06/14 17:05:22",
        "2024-06-14T17:05:22",
        "2024/06/14 05:60:00 PM",
        "2024/02/30 01:00:00 AM",
        "2024/06/14 05:22:42 pm",
        None,
    ]
    want = [
        dt.datetime(2024, 6, 14, 17, 22, 42),
        dt.datetime(2024, 6, 14, 0, 0, 1),
        dt.datetime(2024, 6, 14, 12, 0, 1),
        dt.datetime(2024, 3, 10, 2, 30, 0),
    ] + [None] * 8
    assert _one(spark, parse_timestamp, values) == want


def test_timestamp_is_zone_free(spark):
    df = spark.createDataFrame([("2024/03/10 02:30:00 AM",)], "raw string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(parse_timestamp(F.col("raw"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_timestamp_text_without_digits_gives_null(spark, tmp_path):
    # Read from a file, so that Spark evaluates the parser at run time.
    texts = ["n/a", "", "2024/06/14", "free text that is long enough", "2024/06/14 xx:05:22 PM", "2024/06/14 12:05:22 AM"]
    spark.createDataFrame([(t,) for t in texts], "raw string").write.parquet(str(tmp_path / "raw"))
    rows = spark.read.parquet(str(tmp_path / "raw")).select("raw", parse_timestamp("raw")).collect()
    assert {r[0]: r[1] for r in rows} == dict.fromkeys(texts[:-1]) | {texts[-1]: dt.datetime(2024, 6, 14, 0, 5, 22)}
