"""Exact deduplication by sorting the content itself.

Texts are normalised, dealt into ranges at splitters that Spark samples, and
sorted within each range, spilling to disk as needed. Equal texts then lie
next to each other, and comparing each text in full with the one before it
finds the copies. Ids are part of the sort order, so even a text that makes up
a third of all rows is spread over many ranges; the few groups that a splitter
cuts are joined up again afterwards.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import saved

# Runs are numbered in sort order: the range's number above, the run's place in it below.
RUN_BITS = 40


def normalised(text: F.Column) -> F.Column:
    """Null as empty text, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches):
    """Number the runs of equal neighbours and mark the first row of each."""
    run, last = (TaskContext.get().partitionId() << RUN_BITS) - 1, None
    first = run + 1
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(2)
        same = [text[0].as_py() == last, *pc.equal(text.slice(1), text.slice(0, len(text) - 1)).to_pylist()]
        runs = []
        for s in same:
            run += not s
            runs.append(run)
        last = text[len(text) - 1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(runs, pa.int64()), pa.array([not s for s in same]), pa.array([r == first for r in runs])],
            names=["id", "digest", "run", "head", "edge"],
        )


def exact_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after every run of ASCII white
    space is replaced by one space; null counts as empty. Of equal texts the
    row with the smallest id stays, rows without an id coming last; of rows
    that repeat both id and text, one stays. ``text_sha256`` is the digest of
    the normalised text. Other columns are ignored.
    """
    rows = documents.select(F.col(id).alias("id"), normalised(F.col(text)).alias("text"))
    rows = rows.select("id", F.sha2("text", 256).alias("digest"), "text", F.substring("text", 1, 16).alias("start"))
    order = ["start", "digest", F.asc_nulls_last("id")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions("start", "digest", "text", order[-1])
    kind = documents.schema[id].dataType.simpleString()
    found = saved(placed.select("id", "digest", "text").mapInArrow(_runs, f"id {kind}, digest string, run long, head boolean, edge boolean"))

    runs = found.groupBy("run").agg(F.min("id").alias("keep"), F.count("*").alias("size"), F.first("digest").alias("digest"), F.max("edge").alias("edge"))
    # Only the first run of a range can continue one from the range before.
    cut = runs.join(runs.where("edge").select("digest").distinct(), "digest", "left_semi")
    whole = cut.groupBy("digest").agg(F.min("keep").alias("all_keep"), F.sum("size").alias("all_size"), F.min("run").alias("first_run"))
    groups = runs.where("size > 1 or edge").select("run", "digest", "keep", "size").unionByName(cut.where("size = 1 and not edge").select("run", "digest", "keep", "size"))
    groups = groups.join(whole, "digest", "left").select(
        "run", F.coalesce("all_keep", "keep").alias("keep"), F.coalesce("all_size", "size").alias("size"), F.coalesce("first_run", "run").alias("first_run")
    )
    return found.join(groups, "run", "left").select(
        F.col("id").alias(id),
        F.coalesce("keep", "id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("head") & (F.coalesce("first_run", "run") == F.col("run"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
