"""Hard negatives: rows of other labels that score close to an anchor's positives.

Scores are inner products of vectors made of whole numbers. Searches are
threshold joins between a set of anchors and all rows. The rows of a block are
held as an inverted index, dimension by dimension. A row's last dimensions
stay out of it as long as the norm of that suffix, times the largest such norm
of the anchors, is below the threshold: no pair can reach the threshold by
them alone. Partial scores from the index are completed only for pairs that the
norms left over could still lift to the threshold. A search starts with high
thresholds and repeats with lower ones for the anchors that lack results.

Rows and anchors are dealt into blocks that meet pair by pair, so a task holds
one block of each, however many rows or copies of one vector there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import written

ROWS_IN_BLOCK = 1 << 16
ANCHORS_IN_BLOCK = 1 << 14
# Anchors are compared so many at a time, and dimensions added up so many at a time.
TILE, STEP = 64, 8
# How far below its highest score a window is searched in successive rounds, as a part of its range.
POSITIVE_ROUNDS, NEGATIVE_ROUNDS = (0.3, 0.4, 1.0), (0.1, 1.0)


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The vectors of each table as rows of one width; shorter ones end in zeros. Sums of products are exact in their type."""
    lists = [t["vector"].combine_chunks() for t in tables]
    lengths = [pc.list_value_length(x).to_numpy() for x in lists]
    width = max(n.max(initial=0) for n in lengths)
    out = []
    for x, n in zip(lists, lengths):
        filled = np.zeros((len(n), width), np.int64)
        filled[np.arange(width) < n[:, None]] = x.flatten().to_numpy()
        out.append(filled)
    bound = np.prod([_suffix_norms(m)[:, 0].max(initial=0) for m in out])
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return [m.astype(kind) for m in out]


class Index:
    """An inverted index of a block of rows for pairs that score at least ``threshold`` with these anchors."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, threshold: float):
        self.rows, self.anchors = rows, anchors
        # Entry d is the norm of the dimensions from d on.
        self.row_norms, self.anchor_norms = _suffix_norms(rows), _suffix_norms(anchors)
        covered = self.row_norms * self.anchor_norms.max(axis=0, initial=0) < threshold
        self.sizes = np.where(covered.any(axis=1), covered.argmax(axis=1), rows.shape[1])
        # Rows with more indexed dimensions come first, so a dimension's list is a stretch of them.
        self.order = np.argsort(-self.sizes, kind="stable")
        self.lists = np.ascontiguousarray(rows[self.order].T)

    def search(self, tile: slice, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of each pair of the tile that reaches its anchor's threshold."""
        anchors = self.anchors[tile]
        partial = np.zeros((len(anchors), len(self.rows)), self.lists.dtype)
        ordered = self.sizes[self.order]
        for d in range(0, self.lists.shape[0], STEP):
            listed = np.searchsorted(-ordered, -d)
            # Where the last dimensions of a step are not indexed for a row, they count all the same.
            partial[:, :listed] += anchors[:, d : d + STEP] @ self.lists[d : d + STEP, :listed]
        done = np.minimum(-(-ordered // STEP) * STEP, self.lists.shape[0])
        left = self.row_norms[self.order, done]
        rest = left * self.anchor_norms[tile][:, done]
        a, r = np.nonzero(partial + rest * (1 + 1e-9) >= thresholds[:, None])
        scores, rows, done = partial[a, r].astype(np.int64), self.order[r], done[r]
        for d in np.unique(done).tolist():
            at = np.flatnonzero(done == d)
            if d < self.lists.shape[0]:
                scores[at] += np.einsum("ij,ij->i", anchors[a[at], d:], self.rows[rows[at], d:]).astype(np.int64)
        found = scores >= thresholds[a]
        return a[found], rows[found], scores[found]


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    squares = np.cumsum(vectors[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1))


def _best(pairs: np.ndarray, owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, take: int) -> np.ndarray:
    """Of the given pairs, the first ``take`` of each owner: higher scores first, then smaller ids."""
    pairs = pairs[np.lexsort((ids[pairs], -scores[pairs], owner[pairs]))]
    if not len(pairs):
        return pairs
    starts = np.flatnonzero(np.concatenate([[True], np.diff(owner[pairs]) != 0]))
    return pairs[np.arange(len(pairs)) - np.repeat(starts, np.diff(starts, append=len(pairs))) < take]


def _block_results(rows: pa.Table, asked: pa.Table, take: int, same: bool) -> pa.Table:
    """For each window asked for, its first rows within one block."""
    out = {"window": [np.empty(0, np.int64)], "other": [np.empty(0, np.int64)], "score": [np.empty(0, np.int64)]}
    if rows.num_rows and asked.num_rows:
        vectors, anchors = _matrices(rows, asked)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        window, own_id, own_label, low, high = (asked[c].to_numpy() for c in ("window", "id", "label", "floor", "high"))
        index = Index(vectors, anchors, low.min())
        for start in range(0, len(anchors), TILE):
            a, r, scores = index.search(slice(start, start + TILE), low[start : start + TILE])
            a += start
            fits = (scores <= high[a]) & ((labels[r] == own_label[a]) == same) & (ids[r] != own_id[a])
            best = _best(np.flatnonzero(fits), a, ids[r], scores, take)
            for name, values in (("window", window[a[best]]), ("other", ids[r[best]]), ("score", scores[best])):
                out[name].append(values)
    return pa.table({k: np.concatenate(v) for k, v in out.items()})


def _filled(rows: DataFrame, windows: DataFrame, take: int, same: bool, rounds: tuple[float, ...]) -> DataFrame:
    """The first ``take`` rows of each window: ``window``, ``place`` from 1, ``other`` and ``score``.

    ``windows`` has an anchor's ``id``, ``label`` and ``vector`` and the
    scores ``low`` to ``high`` that count. Each round looks further down, and
    only windows that it did not fill go on to the next one.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_IN_BLOCK))
    dealt = rows.withColumn("part", F.col("number") % parts)
    results, number = [], F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "other"))
    for depth in rounds:
        count = windows.count()
        if not count:
            break
        groups = -(-count // ANCHORS_IN_BLOCK)
        floor = F.greatest("low", F.ceil(F.col("high") - (F.col("high") - F.col("low")) * depth)) if depth < 1 else F.col("low")
        asked = windows.select("*", floor.cast("long").alias("floor"), (F.col("window") % groups).alias("group"))
        asked = asked.select("*", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
        met = dealt.select("*", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"))
        search = lambda x, y: _block_results(x, y, take, same)
        found = met.groupBy("group", "part").cogroup(asked.groupBy("group", "part")).applyInArrow(search, "window long, other long, score long")
        found = written(found.withColumn("place", number).where(F.col("place") <= take))
        if depth < 1:
            full = found.where(F.col("place") == take).select("window")
            found = found.join(full, "window", "left_semi")
            windows = written(windows.join(full, "window", "left_anti"))
        results.append(found)
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], "window long, other long, score long, place int")


def mine(
    vectors: DataFrame, is_anchor: Column, id: str = "id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the first hard negatives.

    Components become ``floor(scale * x)`` and scores are inner products of
    these whole numbers; higher scores come first, then smaller ids. An
    anchor's positives are its first ``positives`` other rows of the same
    label. The negatives of a positive are the first ``negatives`` rows of
    other labels whose score is ``lowest`` to ``highest`` hundredths of the
    positive's. Fewer are returned where there are fewer; a positive without
    any has no rows. The columns are ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Shorter vectors count as ending in zeros. Rows that
    repeat an id are never each other's results, but each counts for others,
    and each repeated anchor row is searched for. An empty table gives an
    empty one. Ids are whole numbers; other columns are ignored. Scores must
    fit into 64 bits.
    """
    v = F.col(f"`{vector}`")
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    named = F.col(f"`{id}`").isNotNull() & F.col(f"`{label}`").isNotNull()
    rows = vectors.where(named & finite).select(
        F.monotonically_increasing_id().alias("number"), F.col(f"`{id}`").cast("long").alias("id"), F.xxhash64(F.col(f"`{label}`")).alias("label"),
        whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    widest, longest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.sqrt(squares))).first()
    kind = "smallint" if (widest or 0) < 2**15 else "bigint"
    rows = written(rows.withColumn("norm", F.sqrt(squares)).withColumn("vector", F.col("vector").cast(f"array<{kind}>")))

    anchors = rows.where("anchor").select(F.col("number").alias("window"), "id", "label", "vector", "norm")
    # No score lies beyond the product of the norms.
    reach = F.ceil(F.col("norm") * (longest or 0.0)) + 1
    own = _filled(rows.drop("anchor", "norm"), anchors.select("window", "id", "label", "vector", (-reach).alias("low"), reach.alias("high")), positives, True, POSITIVE_ROUNDS)
    p = F.col("positive_score")
    low, high = p * lowest, p * highest
    own = written(
        own.withColumnsRenamed({"window": "anchor", "other": "positive_id", "score": "positive_score"}).select(
            "*", F.expr(f"anchor * {positives} + place - 1").alias("window"),
            ((low + F.pmod(-low, F.lit(100))) / 100).cast("long").alias("low"), ((high - F.pmod(high, F.lit(100))) / 100).cast("long").alias("high"),
        )
    )
    asked = own.where("low <= high").join(anchors.withColumnRenamed("window", "anchor"), "anchor")
    found = _filled(rows.drop("anchor", "norm"), written(asked.select("window", "id", "label", "vector", "low", "high")), negatives, False, NEGATIVE_ROUNDS)
    names = asked.select("window", F.col("id").alias("anchor_id"), "positive_id", "positive_score")
    return found.join(names, "window").select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
