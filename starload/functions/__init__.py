"""Column-level building blocks: type labels, parsers, points and names."""

from starload.functions.names import normalize_name, normalize_name_col, normalize_names
from starload.functions.parse import (
    parse_date,
    parse_float,
    parse_integer,
    parse_timestamp,
)
from starload.functions.points import (
    POINT_TYPE,
    format_point,
    parse_point_literal,
    parse_wkt_point,
    wkt_point_failed,
)
from starload.functions.types import DEFAULT_TYPE_LABELS, spark_type_for

__all__ = [
    "DEFAULT_TYPE_LABELS",
    "POINT_TYPE",
    "format_point",
    "normalize_name",
    "normalize_name_col",
    "normalize_names",
    "parse_date",
    "parse_float",
    "parse_integer",
    "parse_point_literal",
    "parse_timestamp",
    "parse_wkt_point",
    "spark_type_for",
    "wkt_point_failed",
]
