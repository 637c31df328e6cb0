"""Well-known-text points and the '(x, y)' literal a database point column takes.

A point is stored as ``struct<x: double, y: double>`` with x the longitude and
y the latitude. Parsing is a regular expression plus casts, so it stays inside
whole-stage code generation; no geometry library is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

POINT_TYPE = StructType([StructField("x", DoubleType(), True), StructField("y", DoubleType(), True)])

# A decimal number as WKT writes it, with an optional exponent.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

# POINT in any case, optional Z, M or ZM, then two to four numbers in brackets.
WKT_POINT_FORM = (
    r"(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*(" + _NUMBER + r")\s+(" + _NUMBER + r")"
    r"(?:\s+" + _NUMBER + r"){0,2}\s*\)\s*\z"
)
WKT_EMPTY_FORM = r"(?i)^\s*POINT\s*(?:ZM|Z|M)?\s+EMPTY\s*\z"

# '(x, y)' as a database point literal, with any spacing.
POINT_LITERAL_FORM = r"^\s*\(\s*(" + _NUMBER + r")\s*,\s*(" + _NUMBER + r")\s*\)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _point_from(c: Column, form: str) -> Column:
    x_text = F.regexp_extract(c, form, 1)
    y_text = F.regexp_extract(c, form, 2)
    return F.when(
        x_text != "",
        F.struct(x_text.try_cast("double").alias("x"), y_text.try_cast("double").alias("y")),
    )


def wkt_point_failed(c: Column | str) -> Column:
    """True for non-NULL text that is neither a WKT point nor POINT EMPTY."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(WKT_POINT_FORM) & ~c.rlike(WKT_EMPTY_FORM)


def parse_wkt_point(c: Column | str, lenient: bool = False) -> Column:
    """WKT point text to ``struct<x, y>``; NULL and POINT EMPTY give NULL.

    Any other text fails the query with an error naming the value, unless
    ``lenient`` is set, in which case it gives NULL.
    """
    c = _col(c)
    point = _point_from(c, WKT_POINT_FORM)
    if lenient:
        return point
    return F.when(
        wkt_point_failed(c), F.raise_error(F.concat(F.lit("not a WKT point: "), c))
    ).otherwise(point)


def format_point(point: Column | str) -> Column:
    """Render a point as '(x, y)'; a NULL point or coordinate gives NULL."""
    p = _col(point)
    return F.concat(
        F.lit("("), p["x"].cast("string"), F.lit(", "), p["y"].cast("string"), F.lit(")")
    )


def parse_point_literal(c: Column | str) -> Column:
    """'(x, y)' text back to ``struct<x, y>``; any other form gives NULL."""
    return _point_from(_col(c), POINT_LITERAL_FORM)
