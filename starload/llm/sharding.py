"""Placing documents in shards through fixed virtual slots.

Every document hashes into one of a fixed number of virtual slots, and a small
versioned map says which shard holds each slot. Shards are balanced by bytes:
only the map is edited when sizes drift or shards are added, and only the
documents of the slots that it moves change place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SLOTS = 4096


def slot_of(id: F.Column, text: F.Column, slots: int = SLOTS) -> F.Column:
    """The virtual slot of a document: by its id, or by its text where it has none."""
    return F.pmod(F.when(id.isNotNull(), F.xxhash64(id)).otherwise(F.xxhash64(text)), F.lit(slots)).cast("int")


def assign_slots(slots: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A map (``version``, ``virtual_slot``, ``shard``) that makes the shards' bytes near equal.

    ``slots`` has ``virtual_slot`` and ``bytes``. With a ``current`` map, each
    shard keeps its slots up to an equal share of the bytes, and only the rest
    moves. Moving slots go, largest first, to the shard with the fewest bytes
    so far. Both inputs have one row per slot, however large the data is.
    """
    if current is None:
        placed = slots.select("virtual_slot", "bytes", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        placed = slots.join(current, "virtual_slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    so_far = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (so_far <= share)
    placed = placed.select("virtual_slot", "bytes", "version", F.when(stays, F.col("shard")).alias("shard"))

    one = placed.agg(
        F.coalesce(F.max("version"), F.lit(0)).alias("version"),
        F.array(*(F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("bytes"))), F.lit(0)).cast("long") for i in range(shards))).alias("loads"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("virtual_slot", "shard"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), F.struct("bytes", "virtual_slot"))), asc=False).alias("moving"),
    )
    # The fold carries each shard's bytes and the choices made so far.
    least = "cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int)"
    moved = F.expr(f"""
        aggregate(moving, named_struct('loads', loads, 'picks', cast(array() as array<int>)), (acc, s) -> named_struct(
            'loads', transform(acc.loads, (v, i) -> if(i = {least}, v + s.bytes, v)),
            'picks', concat(acc.picks, array({least})))).picks""")
    pairs = F.concat("kept", F.zip_with("moving", moved, lambda s, shard: F.struct(s["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))))
    return one.select((F.col("version") + 1).alias("version"), F.inline(pairs)).select("version", "virtual_slot", "shard")


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of the map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a stored map, or None where none is stored yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    newest = stored.agg(F.max("version")).first()[0]
    return None if newest is None else stored.where(F.col("version") == newest)


def shard_documents(documents: DataFrame, map_path: str, shards: int = 8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document, editing the map stored at ``map_path`` for today's sizes.

    Returns ``id``, ``size`` (the text's UTF-8 bytes plus one), ``text_crc32``,
    ``shard``, ``slot`` (the row's place in its shard, without gaps from 0) and
    ``virtual_slot``. A null text counts as empty. Rows that repeat an id share
    a shard. An empty table gives no rows and leaves the map as it was.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(id).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), slot_of(F.col(id), body).alias("virtual_slot")
    )
    slots = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).persist()
    try:
        if slots.head() is not None:
            store_map(assign_slots(slots, shards, latest_map(spark, map_path)), map_path)
        placed = latest_map(spark, map_path)
        if placed is None:
            placed = spark.createDataFrame([], "version int, virtual_slot int, shard int")
        # Where each slot's rows begin in their shard.
        before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
        starts = slots.join(placed, "virtual_slot").select("virtual_slot", "shard", before.alias("start"))
        place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")) - 1
        return rows.join(starts, "virtual_slot").select(
            F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("start") + place).cast("long").alias("slot"), "virtual_slot"
        )
    finally:
        slots.unpersist()
