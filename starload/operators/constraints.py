"""Integrity checks that a database would enforce, as queries returning violations.

Parquet tables enforce no keys, so the loader runs these before it writes and
refuses to write when any returns a row. Each check is one aggregation or one
anti join; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def check_unique(df: DataFrame, keys: Sequence[str], nullable: Sequence[str] = ()) -> DataFrame:
    """Key values held by more than one row, with ``occurrences``.

    Rows where any key column is NULL are not checked, as SQL ``UNIQUE`` does;
    pass the key columns that may legitimately be NULL in ``nullable`` to
    check them anyway.
    """
    cond = F.lit(True)
    for k in keys:
        if k not in nullable:
            cond = cond & _q(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*[_q(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count rows with each column NULL, per ``by`` group; only groups with a NULL.

    With no ``by`` columns the result has one row when any NULL exists, else none.
    """
    counts = [F.count(F.when(_q(c).isNull(), 1)).alias(f"null_{c}") for c in columns]
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | (F.col(f"null_{c}") > 0)
    grouped = df.groupBy(*[_q(b) for b in by]).agg(*counts) if by else df.agg(*counts)
    return grouped.where(any_null)


def missing_references(fact: DataFrame, keys: Sequence[str], dim: DataFrame, dim_keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples of ``fact`` absent from ``dim``, with ``fact_rows`` each.

    The fact is first reduced to its distinct keys with counts (a map-side
    combined aggregate), so the anti join only sees one row per key; the
    dimension side is broadcast when its size estimate is small.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    names = [f"_k{i}" for i in range(len(keys))]
    counted = (
        fact.where(cond)
        .groupBy(*[_q(k).alias(n) for k, n in zip(keys, names)])
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    members = dim.select(*[_q(k).alias(n) for k, n in zip(dim_keys, names)]).distinct()
    missing = counted.join(members, names, "left_anti")
    return missing.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], "fact_rows")


def check_foreign_keys(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """Non-NULL foreign keys absent from the dimension, with the fact rows holding each."""
    missing = missing_references(fact, [fk], dim, [dim_key])
    return missing.select(F.lit(label).alias("dimension"), _q(fk).alias("missing_id"), "fact_rows")
