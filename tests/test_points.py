"""WKT points, their '(x, y)' literal, and the literal read back."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.points import format_point, parse_point_literal, parse_wkt_point


def _points(spark, values, lenient=False):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    p = parse_wkt_point(F.col("raw"), lenient=lenient)
    return [(r[0], r[1]) if r is not None else None for r in [x[0] for x in df.select(p).collect()]]


def test_point_forms(spark):
    values = [
        "POINT (-122.414792 37.785999)",
        "point(1 2)",
        "POINT Z (1 2 3)",
        "POINT ZM (1 2 3 4)",
        "POINT  (-122.4   37.7)",
        "POINT (0 0)",
        "POINT (5e-4 2)",
        "POINT EMPTY",
        None,
    ]
    got = _points(spark, values)
    assert got == [(-122.414792, 37.785999), (1.0, 2.0), (1.0, 2.0), (1.0, 2.0), (-122.4, 37.7), (0.0, 0.0), (0.0005, 2.0), None, None]


@pytest.mark.parametrize("bad", ["junk", "POINT (1)", "LINESTRING (0 0, 1 1)", "POINT (1 2 3 4 5)"])
def test_malformed_point_fails_unless_lenient(spark, bad):
    assert _points(spark, [bad], lenient=True) == [None]
    with pytest.raises(Exception, match="not a WKT point"):
        _points(spark, [bad])


def test_format_point(spark):
    df = spark.createDataFrame([("POINT (-122.41 37.78)",), ("POINT (0 0)",), ("POINT EMPTY",), (None,)], "raw string")
    got = [r[0] for r in df.select(format_point(parse_wkt_point(F.col("raw")))).collect()]
    assert got == ["(-122.41, 37.78)", "(0.0, 0.0)", None, None]


def test_literal_forms(spark):
    df = spark.createDataFrame([("(1.5, -2)",), (" ( 3 ,4 ) ",), ("1, 2",), ("(a, b)",), (None,)], "raw string")
    got = [r[0] for r in df.select(parse_point_literal(F.col("raw"))).collect()]
    assert [(p.x, p.y) if p else None for p in got] == [(1.5, -2.0), (3.0, 4.0), None, None, None]


coordinates = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=20))
def test_format_and_read_back_round_trip(spark, pairs):
    rows = [(f"POINT ({x!r} {y!r})",) for x, y in pairs]
    df = spark.createDataFrame(rows, "raw string")
    text = format_point(parse_wkt_point(F.col("raw")))
    back = df.select(parse_point_literal(text).alias("p")).collect()
    assert [(r.p.x, r.p.y) for r in back] == [(float(x), float(y)) for x, y in pairs]
