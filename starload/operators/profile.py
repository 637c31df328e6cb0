"""Profiles of raw extract text: fill, distinct values, lengths, repeats and versions.

Columns are turned into (column, value) pairs and counted by one aggregation,
so profiling 67 columns is one shuffle of pre-combined pairs rather than 67
distinct-count passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def text_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's texts in ``columns``: equal for rows that agree in all of them, NULL equal to NULL only.

    The texts are digested as a JSON object, which keeps NULL and the limits of
    each text apart. Comparing digests moves 32 bytes a row instead of the row.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[_q(c).cast("string").alias(c) for c in columns])), 256))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-NULL cells, distinct non-NULL texts, most characters in a value."""
    cols = list(columns or df.columns)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def text_counts(df: DataFrame, columns: Sequence[str], count_name: str) -> DataFrame:
    """Distinct non-NULL texts over the given columns, with how many cells hold each."""
    cells = df.select(F.explode(F.array(*[_q(c).cast("string") for c in columns])).alias("raw"))
    return cells.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias(count_name))


def repeated_lines(df: DataFrame, by: str) -> DataFrame:
    """Per ``by`` value: lines, distinct lines over all columns (NULL equals NULL), repeats."""
    lines = df.select(_q(by), text_digest(df.columns).alias("_line"))
    per_line = lines.groupBy(by, "_line").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy(by).agg(
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
    ).withColumn("repeated", F.col("lines") - F.col("distinct_lines"))


def version_summary(
    df: DataFrame, key: str, fields: Sequence[str], file_col: str, version_ts: Column
) -> DataFrame:
    """Per key with two or more versions (distinct field combinations).

    Rows are first reduced per (key, version), which bounds the second
    aggregation by the number of versions of a key rather than its rows.
    """
    per_version = (
        df.where(_q(key).isNotNull())
        .select(_q(key).alias("_k"), text_digest(fields).alias("_version"), _q(file_col).alias("_file"), version_ts.alias("_ts"))
        .groupBy("_k", "_version")
        .agg(
            F.count(F.lit(1)).alias("_sends"),
            F.min("_file").alias("_first"),
            F.max("_file").alias("_last"),
            F.max("_ts").alias("_latest"),
        )
    )
    return (
        per_version.groupBy("_k")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_sends").cast("long").alias("sends"),
            F.min("_first").alias("first_extract"),
            F.max("_last").alias("last_extract"),
            F.max("_latest").alias("latest_data_as_of"),
        )
        .where(F.col("versions") >= 2)
    )


def snapshot_classes(df: DataFrame, key: str, fields: Sequence[str], file_col: str) -> DataFrame:
    """Per file: keys seen for the first time, resent unchanged, or changed.

    A key in file E is unchanged when one of its rows in E equals, field for
    field, a row of that key in an earlier file; new when no earlier file holds
    the key; otherwise changed. After the first reduction each window
    partition holds at most one row per file, so no partition grows with the
    data of one key.
    """
    triples = (
        df.where(_q(key).isNotNull())
        .select(_q(key).alias("_k"), text_digest(fields).alias("_version"), _q(file_col).alias("_file"))
        .distinct()
    )
    version_window = Window.partitionBy("_k", "_version")
    flagged = triples.select(
        "_k", "_file", (F.min("_file").over(version_window) < F.col("_file")).alias("_seen")
    )
    per_key = flagged.groupBy("_file", "_k").agg(F.max("_seen").alias("_resent"))
    first = per_key.withColumn("_first", F.min("_file").over(Window.partitionBy("_k")))
    is_new = F.col("_first") == F.col("_file")
    return first.groupBy(F.col("_file").alias(file_col)).agg(
        F.count(F.when(is_new, 1)).alias("new_ids"),
        F.count(F.when(~is_new & ~F.col("_resent"), 1)).alias("changed_ids"),
        F.count(F.when(~is_new & F.col("_resent"), 1)).alias("unchanged_ids"),
    )


def field_changes(df: DataFrame, key: str, fields: list[str], snapshot: str) -> DataFrame:
    """Fields whose texts differ between a key's rows of one snapshot and those of its snapshot before.

    Returns the key, ``snapshot``, ``previous``, ``column_name`` and the
    distinct non-NULL texts before and after, in ascending order. Rows with a
    NULL key or snapshot are left out.

    Keys that only one snapshot holds, often most of them, are told by the key
    alone. Whole rows are shuffled once, and those of such keys go no further.
    """
    known = df.where(F.col(key).isNotNull() & F.col(snapshot).isNotNull()).select(
        F.col(key).alias("_k"), F.col(snapshot).alias("_s"), F.struct(*[_q(c) for c in fields]).alias("_row")
    )
    again = known.select("_k", "_s").distinct().groupBy("_k").count().where("count > 1").select("_k")
    # A hash join, as a merge join would sort all whole rows.
    sent = known.join(again.hint("shuffle_hash"), "_k", "left_semi").groupBy("_k", "_s").agg(F.collect_set("_row").alias("new"))
    by_key = Window.partitionBy("_k").orderBy("_s")
    pairs = sent.select("_k", "_s", F.lag("_s").over(by_key).alias("_p"), F.lag("new").over(by_key).alias("old"), "new")

    def texts(rows: str, column: str) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(F.col(rows)[column])))

    changed = [
        F.when(texts("old", c) != texts("new", c), F.struct(F.lit(c).alias("column_name"), texts("old", c).alias("old_values"), texts("new", c).alias("new_values")))
        for c in fields
    ]
    rows = pairs.where("_p is not null").select("_k", "_s", "_p", F.explode(F.array_compact(F.array(*changed))).alias("c"))
    return rows.select(F.col("_k").alias(key), F.col("_s").alias(snapshot), F.col("_p").alias("previous"), "c.*")
