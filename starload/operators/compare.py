"""Compare two tables that should hold the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets of rows that are compared by digest, per value of the grouping columns.
BUCKETS = 4096


def _q(name: str):
    return F.col(f"`{name}`")


def row_differences(left: DataFrame, right: DataFrame, by: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Rows of ``left`` and ``right`` (same columns) that have no equal partner, counted per value of ``by``.

    Equal rows are paired one to one, and NULL equals NULL. Returns the ``by``
    columns with ``left_rows``, ``right_rows``, ``missing`` (rows only on the
    left) and ``surplus`` (rows only on the right), for values that have any.

    Rows are dealt into buckets by ``by``, and each side is summed up as a
    count and a digest per bucket. Whole rows are shuffled only for buckets
    whose sums differ, so comparing equal tables moves next to nothing. The
    list of those buckets goes to every task: at most ``buckets`` for each
    combination of the ``by`` columns before the last, which should be few.
    """
    values = [_q(c) for c in left.columns]
    nulls = F.array(*[v.isNull() for v in values])
    bucket = [*[_q(c).alias(f"_by{i}") for i, c in enumerate(by[:-1])], F.pmod(F.xxhash64(*map(_q, by)), F.lit(buckets)).alias("_bucket")]
    names = [*[f"_by{i}" for i in range(len(by) - 1)], "_bucket"]

    def sums(side: DataFrame, sign: int) -> DataFrame:
        # Sums, unlike exclusive ors, also notice rows that come twice.
        digests = [(sign * F.xxhash64(*values, nulls, F.lit(salt)).cast("decimal(20,0)")).alias(f"_d{salt}") for salt in (0, 1)]
        return side.select(*bucket, F.lit(sign).alias("_n"), *digests)

    totals = sums(left, 1).unionByName(sums(right, -1)).groupBy(*names).agg(*[F.sum(c).alias(c) for c in ("_n", "_d0", "_d1")])
    differing = totals.where("_n != 0 or _d0 != 0 or _d1 != 0").select(*names)

    def suspects(side: DataFrame, on_left: int) -> DataFrame:
        same = [F.col(f"s.{n}").eqNullSafe(F.col(f"d.{n}")) for n in names]
        rows = side.select("*", *bucket).alias("s").join(F.broadcast(differing).alias("d"), same, "left_semi")
        return rows.select(*values, F.lit(on_left).alias("_l"), F.lit(1 - on_left).alias("_r"))

    rows = suspects(left, 1).unionByName(suspects(right, 0)).groupBy(*values).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    apart = F.col("_l") - F.col("_r")
    return rows.groupBy(*map(_q, by)).agg(
        F.sum("_l").alias("left_rows"), F.sum("_r").alias("right_rows"),
        F.sum(F.greatest(apart, F.lit(0))).alias("missing"), F.sum(F.greatest(-apart, F.lit(0))).alias("surplus"),
    ).where("missing > 0 or surplus > 0")
