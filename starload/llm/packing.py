"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut, all others stay whole. Pieces are
dealt at random into blocks of a few thousand, and several islands evolve
packings of each block: a child takes whole well-filled sequences from one
parent, drops what is then held twice, and fits the displaced pieces into the
fullest sequences with room. Islands pass their best packing on to the next
island before they evolve again, and the best of a block wins. Pieces whose
sequences stayed loosely filled are dealt into new blocks once more.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import saved
from starload.llm.tokens import word_ids

BLOCK_PIECES = 4000
ISLANDS = 2
POPULATION = 4
GENERATIONS = 12

Bins = list[list[int]]


def best_fit(lengths: list[int], items: list[int], capacity: int, bins: Bins | None = None) -> Bins:
    """Put each item into the fullest bin with room for it, opening bins as needed."""
    bins = [list(b) for b in bins or ()]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some bin has room r
    for k, b in enumerate(bins):
        room = capacity - sum(lengths[i] for i in b)
        by_room[room].append(k)
        open_rooms |= 1 << room
    for i in items:
        fits = open_rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        room -= lengths[i]
        by_room[room].append(k)
        open_rooms |= 1 << room
    return bins


def _fills(lengths: list[int], bins: Bins) -> list[int]:
    return [sum(lengths[i] for i in b) for b in bins]


def _cost(lengths: list[int], bins: Bins) -> tuple[int, int]:
    """Fewer bins first, then fuller ones."""
    return len(bins), -sum(f * f for f in _fills(lengths, bins))


def crossover(lengths: list[int], capacity: int, giver: Bins, taker: Bins, rng: random.Random) -> Bins:
    """The taker's packing with a random half of the giver's well-filled bins put in whole."""
    fills = _fills(lengths, giver)
    full = sorted(range(len(giver)), key=lambda k: -fills[k])[: max(1, len(giver) * 3 // 4)]
    given = [giver[k] for k in full if rng.random() < 0.5]
    held = {i for b in given for i in b}
    kept, displaced = [], []
    for b in taker:
        if held.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in held]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, capacity, given + kept)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Bins] = ()) -> Bins:
    """The best packing found from the elites and some new packings; stops when none can be better."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    items = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    people = list(elites) or [best_fit(lengths, items, capacity)]
    while len(people) < POPULATION and min(map(len, people)) > least:
        order = sorted(items, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.2))
        people.append(best_fit(lengths, order, capacity))
    people.sort(key=lambda p: _cost(lengths, p))
    for _ in range(GENERATIONS):
        if len(people[0]) <= least or len(people) < 2:
            break
        giver, taker = rng.sample(people, 2)
        people.append(crossover(lengths, capacity, giver, taker, rng))
        people.sort(key=lambda p: _cost(lengths, p))
        people.pop()
    return people[0]


def _island(capacity: int):
    """Evolve one block's pieces on one island; ``guest`` rows hold the packing that came from the other island."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("item", "ascending")])
        guest = table.column("guest").to_numpy(zero_copy_only=False)
        own = table.filter(pa.array(~guest))
        lengths = own.column("length").to_pylist()
        elites = []
        for part in (own, table.filter(pa.array(guest))):
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(part.column("bin").to_pylist()):
                if b is not None:
                    bins.setdefault(b, []).append(i)
            if bins:
                elites.append(list(bins.values()))
        block, island = own.column("block")[0].as_py(), own.column("island")[0].as_py()
        best = evolve(lengths, capacity, hash((block, island, len(elites))), elites)
        bin_of = np.empty(len(lengths), np.int64)
        for k, b in enumerate(best):
            bin_of[b] = k
        fills = np.array(_fills(lengths, best), np.int64)[bin_of]
        own = own.drop_columns(["bin", "bins", "fill"])
        return own.append_column("bin", pa.array(bin_of)).append_column("bins", pa.array(np.full(len(lengths), len(best)))).append_column("fill", pa.array(fills))

    return run


def _packed(items: DataFrame, count: int, capacity: int, salt: int) -> DataFrame:
    """Items (``item``, ``length``) with their ``block`` and ``bin`` in it, and how full the bin is."""
    blocks = -(-count // BLOCK_PIECES)
    islands = F.explode(F.array(*map(F.lit, range(ISLANDS))))
    rows = items.select("item", "length", F.pmod(F.xxhash64("item", F.lit(salt)), F.lit(blocks)).alias("block"), islands.alias("island"))
    rows = rows.select("*", *(F.lit(None).cast("long").alias(c) for c in ("bin", "bins", "fill")), F.lit(False).alias("guest"))
    schema = "item long, length long, block long, island int, guest boolean, bin long, bins long, fill long"
    first = rows.groupBy("block", "island").applyInArrow(_island(capacity), schema)
    migrants = F.explode(F.array(F.struct("island", F.lit(False).alias("guest")), F.struct(((F.col("island") + 1) % ISLANDS).alias("island"), F.lit(True).alias("guest"))))
    mixed = first.withColumn("to", migrants).select("item", "length", "block", "to.island", "to.guest", "bin", "bins", "fill")
    second = saved(mixed.groupBy("block", "island").applyInArrow(_island(capacity), schema))
    best = second.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best")).select("block", "best.island")
    return second.join(best, ["block", "island"]).select("item", "length", "block", "bin", "fill")


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row (``item``, a unique number, and ``length``) a ``sequence_id`` and an ``offset`` in it.

    No sequence holds more than ``capacity``, and offsets have no gaps. Items
    as long as a sequence have one to themselves; longer ones are an error of
    the caller's.
    """
    whole = items.where(F.col("length") >= capacity).select("item", "length", (-1 - F.col("item")).alias("sequence_id"))
    rest = items.where(F.col("length") < capacity)
    first = saved(_packed(rest, rest.count(), capacity, 0))
    loose = F.col("fill") < capacity * 49 // 50
    again = first.where(loose).select("item", "length")
    second = _packed(again, again.count(), capacity, 1)
    # Blocks and bins are numbered apart, the second pass in odd numbers.
    number = (F.col("block") * BLOCK_PIECES * 4 + F.col("bin")) * 2
    placed = whole.union(first.where(~loose).select("item", "length", number)).union(second.select("item", "length", number + 1))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("item")) - F.col("length")
    return placed.select("item", "sequence_id", before.alias("offset"))


def tokenised_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, ``end_id`` last, in pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that the session's driver
    can read. Columns: the id, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers).
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words = word_ids(model.value)
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for k, value in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = words.of(value.as_py() or b"") + end
                for p, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(k)
                    piece.append(p)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            piece = pa.array(piece, pa.int32())
            start = np.asarray(piece, np.int64) * capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), piece, pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[id].dataType.simpleString()
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents: the columns of :func:`tokenised_pieces` with ``sequence_id`` and ``offset``.

    A null or empty text is one piece that holds only ``end_id``. Rows are
    packed one by one, so repeated rows are each packed; an empty table gives
    no rows; other columns are ignored.
    """
    pieces = saved(tokenised_pieces(documents, tokenizer, capacity, end_id, id, text).withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")
