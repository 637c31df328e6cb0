"""Current rows: one row per key, the newest record winning.

The reduction is an aggregate (``max_by`` over a ranking struct), not a
window: Spark combines rows map-side before the shuffle, so a key repeated in
a third of the input is reduced per partition first instead of landing whole
in one task. The rule is associative and idempotent, so merging extracts one
at a time in any grouping gives the same table as merging them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_per_key(df: DataFrame, key: str, version: str, tiebreak: str) -> DataFrame:
    """Keep, per non-NULL ``key``, the row with the greatest ``version``.

    NULL versions rank lowest; equal versions are decided by the greater
    ``tiebreak`` (the later batch). Rows equal in every column are one row.
    Rows with a NULL key are left out. Column order is kept.
    """
    rank = F.struct(_q(version).isNotNull(), _q(version), _q(tiebreak))
    row = F.struct(*[_q(c) for c in df.columns])
    return (
        df.where(_q(key).isNotNull())
        .groupBy(_q(key).alias("_key"))
        .agg(F.max_by(row, rank).alias("_row"))
        .select("_row.*")
    )


def merge_current(current: DataFrame, batch: DataFrame, key: str, version: str, tiebreak: str) -> DataFrame:
    """Upsert one batch into a current table by key under the same rule."""
    return latest_per_key(current.unionByName(batch), key, version, tiebreak)
