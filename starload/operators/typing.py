"""Type raw extract text by the dictionary, with every conversion a native expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from starload.functions.parse import (
    DECIMAL_FORM,
    parse_date,
    parse_float,
    parse_integer,
    parse_timestamp,
)
from starload.functions.points import WKT_EMPTY_FORM, parse_wkt_point
from starload.sources.dictionary import Dictionary, Field


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def typed_value(raw: Column, field: Field, lenient_points: bool = False) -> Column:
    """The typed value of one field's raw text."""
    if field.is_point:
        return parse_wkt_point(raw, lenient=lenient_points)
    t: DataType = field.read_type
    if isinstance(t, StringType):
        return raw
    if isinstance(t, IntegerType):
        return parse_integer(raw)
    if isinstance(t, FloatType):
        return parse_float(raw)
    if isinstance(t, DateType):
        return parse_date(raw)
    if isinstance(t, TimestampNTZType):
        return parse_timestamp(raw)
    if isinstance(t, DecimalType):
        return F.when(raw.rlike(DECIMAL_FORM), raw.try_cast(t))
    return raw.try_cast(t)


def type_fields(df: DataFrame, dictionary: Dictionary, lenient_points: bool = False) -> DataFrame:
    """Replace each field's text by its typed value, keeping column positions.

    Columns that are not dictionary fields (such as ``extract_date``) pass
    through. Rows are never dropped: a cell that does not parse becomes NULL,
    except a malformed point, which fails the query unless ``lenient_points``.
    """
    by_name = {f.name: f for f in dictionary.fields}
    cols = []
    for c in df.columns:
        f = by_name.get(c)
        cols.append(typed_value(_q(c), f, lenient_points).alias(c) if f else _q(c))
    return df.select(*cols)


def failed_cells(
    df: DataFrame, dictionary: Dictionary, empty_point_fails: bool = True
) -> dict[str, Column]:
    """Per field, a Boolean column: raw text present but typed value NULL.

    ``df`` holds the raw text under the source names. Points are parsed
    leniently here. ``empty_point_fails`` decides whether POINT EMPTY, which
    is valid WKT with no coordinates, counts as a failure.
    """
    out = {}
    for f in dictionary.fields:
        raw = _q(f.name)
        failed = raw.isNotNull() & typed_value(raw, f, lenient_points=True).isNull()
        if f.is_point and not empty_point_fails:
            failed = failed & ~raw.rlike(WKT_EMPTY_FORM)
        out[f.name] = failed
    return out
