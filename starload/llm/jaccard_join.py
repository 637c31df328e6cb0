"""Similarity self-join of documents on the Jaccard index of their word n-grams.

Two documents link when their sets of word n-grams (shingles) have a Jaccard
index of at least ``percent`` hundredths. Candidates come from prefix
filtering: under one order of all shingles, rarest first, two sets that link
share a shingle among the first few of each. Only those prefixes are shuffled
and joined; length, position and a parity sketch of the whole set (a lower
bound of how much two sets differ) discard most candidates before the full
sets are compared, once per pair.

The join reports links as connected components. That keeps groups of
thousands of near copies affordable: each group is first tied together around
its most typical member, and only pairs that are still in different
components are compared after that, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.storage import saved
from starload.llm.words import mix, shingle_hashes, word_hashes

# Slots of the frequency sketch that orders shingles; its size does not grow with the data.
FREQUENCY_SLOTS = 1 << 20
PARITY_BITS = 256


def _sets(text: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    for t in text.cast(pa.large_binary()):
        data = t.as_py()
        yield np.unique(shingle_hashes(word_hashes(data or b"", fold_case=True), width))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64) & (FREQUENCY_SLOTS - 1)


def _frequencies(documents: DataFrame, text: str, width: int) -> np.ndarray:
    """How many documents hold a shingle of each slot, over all documents."""

    def count(batches):
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            slots = [_slots(s) for s in _sets(batch.column(0), width)]
            total += np.bincount(np.concatenate([np.empty(0, np.int64), *slots]), minlength=FREQUENCY_SLOTS)
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    counts = documents.select(text).mapInArrow(count, "counts binary")
    return counts.rdd.map(lambda r: np.frombuffer(r.counts, np.uint32)).treeReduce(lambda x, y: x + y)


def _profiles(documents: DataFrame, id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, its parity sketch and its prefix, rarest first."""
    frequency = documents.sparkSession.sparkContext.broadcast(_frequencies(documents, text, width))

    def profile(batches):
        counts = frequency.value
        for batch in batches:
            rows = {"size": [], "key": [], "parity": [], "prefix": []}
            for s in _sets(batch.column(1), width):
                n = len(s)
                odd = np.bincount((s & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                order = np.lexsort((s, counts[_slots(s)]))
                rows["size"].append(n)
                rows["key"].append(xxhash.xxh3_128_digest(s.tobytes()) if n else None)
                rows["parity"].append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                rows["prefix"].append(s[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows["size"], pa.int64()), pa.array(rows["key"], pa.binary()),
                 pa.array(rows["parity"], pa.list_(pa.int64())), pa.array(rows["prefix"], pa.list_(pa.int64()))],
                names=["id", *rows],
            )

    kind = documents.schema[id].dataType.simpleString()
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(profile, f"id {kind}, size long, key binary, parity array<long>, prefix array<long>")


def _shared_prefixes(sets: DataFrame) -> DataFrame:
    """Prefix shingles that more than one set holds: ``shingle``, ``set``, its ``size`` and the shingle's ``place`` in it."""
    entries = sets.select("set", "size", F.posexplode("prefix").alias("place", "shingle"))
    # Counted where they are dealt out by shingle, so that they are shuffled once.
    holders = F.count("*").over(Window.partitionBy("shingle"))
    return saved(entries.withColumn("n", holders).where("n > 1").drop("n"))


def _least_common(percent: int) -> F.Column:
    """The least intersection that two sets of the sizes of ``x`` and ``y`` need."""
    return F.ceil((F.col("x.size") + F.col("y.size")) * percent / F.lit(100 + percent) - 1e-9)


def _sizes_fit(percent: int) -> F.Column:
    """Whether entries ``x`` and ``y`` of one shingle pass the length and position filters."""
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    length = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
    return length & (left >= _least_common(percent))


def _parities_fit(percent: int) -> F.Column:
    """Whether the parity sketches of ``x`` and ``y`` leave room for enough common shingles."""
    differ = sum((F.bit_count(F.col(f"x.parity{i}").bitwiseXOR(F.col(f"y.parity{i}"))) for i in range(PARITY_BITS // 64)), F.lit(0))
    return differ <= F.col("x.size") + F.col("y.size") - 2 * _least_common(percent)


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, id: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets link. Only the texts of these pairs are read again."""

    def whole(batches):
        for batch in batches:
            found = list(_sets(batch.column(2), width))
            same = [xxhash.xxh3_128_digest(s.tobytes()) == k.as_py() for s, k in zip(found, batch.column(1))]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["set", "shingles"])
            yield out.filter(pa.array(same, pa.bool_()))

    wanted = saved(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set").select("one", "key", "set"))
    shingles = saved(documents.select(F.col(id).alias("one"), F.col(text).alias("text")).join(wanted, "one").select("set", "key", "text").mapInArrow(whole, "set long, shingles array<long>"))
    both = pairs.join(shingles.toDF("b", "sb"), "b").join(shingles.toDF("a", "sa"), "a")
    both = both.select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), F.size(F.array_intersect("sa", "sb")).alias("common"))
    return saved(both.where((100 + percent) * F.col("common") >= (F.col("na") + F.col("nb")) * percent).select("a", "b"))


def _links(documents: DataFrame, rows: DataFrame, id: str, text: str, width: int, percent: int) -> DataFrame:
    """Key and component of every distinct set that links with another one."""
    known = rows.where("size > 0 and id is not null").groupBy("key")
    entries = _shared_prefixes(known.agg(F.min("row").alias("set"), F.first("size").alias("size"), F.first("prefix").alias("prefix")))
    parities = [F.first(F.col("parity")[i]).alias(f"parity{i}") for i in range(PARITY_BITS // 64)]
    sets = saved(known.agg(F.min("row").alias("set"), F.min("id").alias("one"), F.first("size").alias("size"), F.first(F.size("prefix")).alias("length"), *parities))
    sketches = sets.drop("key", "one", "length")
    check = (documents, id, text, width, percent)

    # A set whose rare shingles are nearly all shared is typical of its group: it has few changes of its own.
    typical = entries.groupBy("set").agg(F.count("*").alias("common")).join(sets, "set").select("set", (F.col("length") - F.col("common")).alias("changes"))
    centre = entries.join(typical, "set").groupBy("shingle").agg(F.min(F.struct("changes", "set", "size", "place")).alias("c")).select("shingle", "c.*")
    near = entries.alias("y").join(centre.alias("x"), "shingle").where((F.col("x.set") != F.col("y.set")) & _sizes_fit(percent))
    near = near.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    near = near.join(sketches.alias("x"), F.col("a") == F.col("x.set")).join(sketches.alias("y"), F.col("b") == F.col("y.set")).where(_parities_fit(percent))
    near = saved(near.select("a", "b"))
    first = _verified(near, sets, *check)

    named = components(first).withColumnRenamed("node", "set")
    rest = entries.join(named, "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = rest.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle")
    rest = rest.join(mixed, "shingle").join(sketches.drop("size"), "set")
    apart = (F.col("x.set") < F.col("y.set")) & (F.col("x.component") != F.col("y.component"))
    pairs = rest.alias("x").join(rest.alias("y"), "shingle").where(apart & _sizes_fit(percent) & _parities_fit(percent))
    pairs = pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    # Pairs that failed the first time are not compared again.
    failed = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = _verified(saved(pairs.join(failed, ["a", "b"], "left_anti")), sets, *check)
    found = components(first.union(second)).withColumnRenamed("node", "set")
    return found.join(sets.select("set", "key"), "set").select("key", "component")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the document
    itself included. Words are split at ASCII white space with A-Z read as
    a-z; a text of fewer than ``width`` words is one shingle. Null, empty and
    blank texts have no shingles and link with nothing. Rows may repeat an id
    and are then each reported; a row without an id has no component of its
    own and makes no links for others. Other columns are ignored.
    """
    rows = saved(_profiles(documents, id, text, width, percent).withColumn("row", F.monotonically_increasing_id()))
    found = _links(documents, rows, id, text, width, percent)
    # A set without links is a component of its own, named by its key.
    name = F.coalesce(F.col("component").cast("string").cast("binary"), "key")
    rows = rows.select("id", "size", "key").join(found, "key", "left").withColumn("component", name)
    least = rows.groupBy("component").agg(F.min("id").alias("least"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )
