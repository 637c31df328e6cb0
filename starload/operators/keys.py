"""Surrogate keys without a single-partition window.

:func:`with_row_index` numbers rows densely the way ``zipWithIndex`` does:
one cheap pass counts rows per partition, the running sum of those counts
(one row per partition) is broadcast as offsets, and each row adds its
position within its partition. No row is shuffled for the numbering and no
task holds more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_part"
_POS = "_pos"
_OFF = "_offset"


def with_row_index(df: DataFrame, name: str, start: int | Column = 1) -> DataFrame:
    """Append ``name`` = ``start`` + a dense 0-based row number, in partition order.

    ``df`` must produce the same partitions each time it is evaluated, as a
    file scan or a sort does; rows then get distinct, consecutive numbers.
    Within a partition rows keep their order, so a sorted ``df`` is numbered
    in sort order.
    """
    pid = F.spark_partition_id()
    counts = df.select(pid.alias(_PID)).groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is as small as the partition count.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    tagged = df.select(
        "*",
        pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_POS),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return tagged.join(F.broadcast(offsets), _PID).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (start_col.cast("long") + F.col(_OFF) + F.col(_POS)).alias(name),
    )


def new_members(candidates: DataFrame, existing: DataFrame, member: str) -> DataFrame:
    """Distinct non-NULL candidate values that are not yet members (exact match)."""
    values = candidates.select(F.col(f"`{member}`")).where(F.col(f"`{member}`").isNotNull()).distinct()
    return values.join(existing.select(f"`{member}`"), member, "left_anti")


def key_new_members(new: DataFrame, member: str, key: str, start: int) -> DataFrame:
    """Key new members densely from ``start`` upward.

    Keys follow the order in which the distinct members come out of their
    shuffle, not member order: numbering needs no sort, and which member gets
    which new key carries no meaning.
    """
    return with_row_index(new, key, start).select(key, f"`{member}`")
