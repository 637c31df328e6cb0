"""Relational databases as a source and a sink, through Spark's JDBC data source.

Writing appends a table's rows; struct points travel as the '(x, y)' text a
database point column accepts on insert. Reading can split a table into
ranges of a numeric key so that many tasks fetch it in parallel: Spark puts
rows below the first bound (and NULL keys) in the first range and rows above
the last bound in the last range, so no row is lost or read twice whatever
bounds are given. Connection settings come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.points import POINT_TYPE, format_point, parse_point_literal


def point_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType == POINT_TYPE]


def to_database_rows(df: DataFrame) -> DataFrame:
    """Points rendered as '(x, y)' text; every other column unchanged."""
    points = set(point_columns(df.schema))
    return df.select(
        *[format_point(F.col(f"`{c}`")).alias(c) if c in points else F.col(f"`{c}`") for c in df.columns]
    )


def from_database_rows(df: DataFrame, point_names: list[str]) -> DataFrame:
    """Read-back rows with the named '(x, y)' text columns turned into points again."""
    return df.select(
        *[parse_point_literal(F.col(f"`{c}`")).alias(c) if c in point_names else F.col(f"`{c}`") for c in df.columns]
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = 10000,
) -> None:
    """Append (or otherwise write) ``df`` to a database table; points go as text.

    ``stringtype=unspecified`` lets a PostgreSQL server cast the point text
    into a point column on insert; other databases ignore it.
    """
    props = {"stringtype": "unspecified", "batchsize": str(batch_size), **properties}
    to_database_rows(df).write.jdbc(url, table, mode=mode, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """Smallest and largest ``key`` of a table, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_key: str | None = None,
    partitions: int = 1,
    point_names: list[str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table, optionally as ``partitions`` ranges of ``split_key``."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **properties}
    if split_key and partitions > 1:
        bounds = key_bounds(spark, url, table, split_key, props)
        if bounds is not None:
            lo, hi = bounds
            df = spark.read.jdbc(
                url, table, column=split_key, lowerBound=lo, upperBound=hi + 1,
                numPartitions=partitions, properties=props,
            )
            return from_database_rows(df, point_names or [])
    df = spark.read.jdbc(url, table, properties=props)
    return from_database_rows(df, point_names or [])
