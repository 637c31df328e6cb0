"""Scoring documents by cross-entropy difference between two language models.

A target model (of the kind of text that is wanted) and a background model (of
the whole corpus) are word-bigram models over all words of both, smoothed
alike. A document's score is how much less the target model loses per word
than the background model; high scores mark documents that resemble the target.

Texts run in a circle: a mark that counts as a word stands for a text's end
and comes before its first word. Every word is then predicted once and
predicts once, so all that a bigram's probability needs is counted where the
bigrams that end in one word meet. Bigrams are dealt into buckets by that
word, counted there, and what they add to each document is sent back and
summed. Frequent words would fill a bucket: their counts are broadcast and
their bigrams dealt apart, and frequent bigrams are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import word_hashes, word_spans

SMOOTHING = 20.0
# Words in a bucket, on average. A word or bigram with a sixteenth of that is frequent.
BUCKET_WORDS = 1 << 21
# Texts are read in chunks of about so many bytes and at most so many texts.
CHUNK_BYTES = 1 << 23
CHUNK_TEXTS = 1 << 16
END = np.uint64(0)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of texts: where each starts, the number of words of each text, and all words with the text each is in.

    Words are hashes, and the mark of the end follows those of each text that has any.
    """
    start, size, held = 0, 0, []
    for i, t in enumerate(texts.cast(pa.large_binary()), 1):
        held.append(t.as_py() or b"")
        size += len(held[-1])
        if size >= CHUNK_BYTES or len(held) == CHUNK_TEXTS or i == len(texts):
            data = b"\n".join(held)
            ends = np.cumsum([len(t) + 1 for t in held])
            before = np.searchsorted(word_spans(data)[0], ends)
            counts = np.diff(before, prepend=0)
            some = np.flatnonzero(counts)
            yield start, counts, np.insert(word_hashes(data, fold_case=True), before[some], END), np.repeat(np.arange(len(held)), counts + (counts > 0))
            start, size, held = i, 0, []


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the ascending ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _counted(texts: DataFrame, target: DataFrame, values) -> DataFrame:
    """How often each of the ``values`` of a chunk's words occurs: ``value``, ``wanted`` (in the target) and ``corpus``."""

    def count(batches):
        for batch in batches:
            for _, _, words, _ in _chunks(batch.column(0)):
                found, n = np.unique(values(words), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["value", "n"])

    none = F.lit(0).cast("long")
    wanted = target.mapInArrow(count, "value long, n long").select("value", F.col("n").alias("wanted"), none.alias("corpus"))
    corpus = texts.mapInArrow(count, "value long, n long").select("value", none.alias("wanted"), F.col("n").alias("corpus"))
    return wanted.union(corpus).groupBy("value").agg(F.sum("wanted").alias("wanted"), F.sum("corpus").alias("corpus"))


def _table(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Values, ascending, and their two counts."""
    values = np.array([r.value for r in rows], np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.array([(r.wanted, r.corpus) for r in rows], float).reshape(-1, 2)[order]


def _gain(pair: np.ndarray, word: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """What bigrams add to a score, from the counts of each and of its last word in target and corpus.

    The corpus's counts are scaled to the target's size. A bigram's probability
    is divided by the count of its first word; here it is that of its last one,
    which comes first in the text's next bigram.
    """
    scale = totals[0] / totals
    single = (word * scale + 1) / (totals[0] + vocabulary)
    logs = np.log((pair * scale + SMOOTHING * single) / (word * scale + SMOOTHING))
    return logs[:, 0] - logs[:, 1]


def score(documents: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", target_text: str = "text", size: int = BUCKET_WORDS) -> DataFrame:
    """One row per document: ``id``, ``n_words`` and ``score``, the mean gain per word in nats.

    Both models count all words of all their texts, and a text's end counts as
    a word of it. Words are split at ASCII white space with A-Z read as a-z. A
    text without words scores null, and so does every text when the target has
    no words. Rows are scored one by one, so repeated rows are each reported;
    other columns are ignored. ``size`` is the number of words that are
    gathered in one place; it does not change the scores.
    """
    context = documents.sparkSession.sparkContext
    texts, wanted_texts = documents.select(text), target.select(target_text)
    frequent = F.col("wanted") + F.col("corpus") >= max(1, size // 16)
    listed = F.collect_list(F.when(frequent, F.struct("value", "wanted", "corpus")))
    all_words = _counted(texts, wanted_texts, lambda words: words)
    found = all_words.agg(F.count("*").alias("n"), F.sum("wanted").alias("wanted"), F.sum("corpus").alias("corpus"), listed.alias("frequent")).first()
    kind = documents.schema[id].dataType.simpleString()
    vocabulary, totals = found.n, np.array([found.wanted or 0, found.corpus or 0], float)
    hot, hot_counts = _table(found.frequent)
    buckets = int(totals.sum()) // size + 1

    def hot_pairs(words):
        """Each bigram of two frequent words as one number, and which bigrams these are."""
        at, known = _find(words, hot)
        both = known & np.roll(known, 1)
        return (at * len(hot) + np.roll(at, 1)).astype(np.uint64), both, known

    def only_hot(words):
        pairs, both, _ = hot_pairs(words)
        return pairs[both]

    pairs, pair_counts = _table(_counted(texts, wanted_texts, only_hot).where(frequent).collect() if len(hot) else [])
    scored = totals.all()
    gains = _gain(pair_counts, hot_counts[(pairs // np.uint64(max(1, len(hot)))).astype(np.int64)], totals, vocabulary) if scored else np.zeros(len(pairs))
    shared = context.broadcast((pairs, gains))

    def deal(from_target):
        def run(batches):
            pairs, gains = shared.value
            chunk = TaskContext.get().partitionId() << 32
            for batch in batches:
                for start, counts, words, owner in _chunks(batch.column(0)):
                    number, both, known = hot_pairs(words)
                    at, done = _find(number, pairs)
                    done &= both
                    sums = np.bincount(owner[done], gains[at[done]], len(counts))
                    before = np.roll(words, 1)
                    bucket = (np.where(known, words * np.uint64(0x9E3779B97F4A7C15) + before, words) >> np.uint64(8)) % np.uint64(buckets)
                    # In order of bigrams, which compresses well.
                    rest = np.flatnonzero(~done)
                    rest = rest[np.lexsort((before[rest], words[rest]))]
                    rest = rest[np.argsort(bucket[rest].astype(np.uint16 if buckets <= 1 << 16 else np.int64), kind="stable")]
                    cuts = np.flatnonzero(np.diff(bucket[rest])) + 1
                    parts = np.split(rest, cuts)
                    n = len(parts)
                    # The first part takes along what is known of the texts.
                    first = lambda value: [value, *[None] * (n - 1)]
                    ids = batch.column(1).slice(start, len(counts))
                    held = pa.ListArray.from_arrays(pa.array([0, *[len(ids)] * n], pa.int32()), ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(bucket[p[0]]) if len(p) else chunk % buckets for p in parts], pa.int64()), pa.array([chunk] * n, pa.int64()), pa.array([from_target] * n),
                         *(pa.array([column[p].tobytes() for p in parts], pa.binary()) for column in (words, before, owner.astype(np.uint16))),
                         held, pa.array(first(counts.astype(np.int64).tobytes()), pa.binary()), pa.array(first(sums.tobytes()), pa.binary())],
                        names=["bucket", "chunk", "target", "word", "before", "owner", "ids", "counts", "sums"],
                    )
                    chunk += 1

        return run

    def add_up(table: pa.Table) -> pa.Table:
        """Count a bucket's bigrams and sum what they add to each text."""
        joined = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint64)
        words, before = joined("word"), joined("before")
        owners = [np.frombuffer(x, np.uint16) for x in table.column("owner").to_pylist()]
        from_target = np.repeat(table.column("target").to_numpy(), [len(o) for o in owners]).astype(bool)
        order = np.lexsort((before, words))
        words, before, from_target = words[order], before[order], from_target[order]
        new_word = np.diff(words, prepend=~words[:1]) != 0
        new_pair = new_word | (np.diff(before, prepend=before[:1]) != 0)
        pair = np.cumsum(new_pair) - 1
        both = lambda group: np.stack([np.bincount(group, from_target), np.bincount(group, ~from_target)], 1)
        word, word_counts = (np.cumsum(new_word) - 1)[new_pair], both(np.cumsum(new_word) - 1)
        at, known = _find(words[new_word], hot)
        word_counts[known] = hot_counts[at[known]]
        gain = np.empty(len(words))
        gain[order] = _gain(both(pair), word_counts[word], totals, vocabulary)[pair] if scored else 0.0
        texts, sums, end = [], [], 0
        for o in owners:
            which, place = np.unique(o, return_inverse=True)
            texts.append(which.tobytes())
            sums.append(np.bincount(place, gain[end : end + len(o)]).tobytes())
            end += len(o)
        out = table.select(["chunk", "ids", "counts", "sums"]).append_column("owner", pa.array(texts, pa.binary())).append_column("gains", pa.array(sums, pa.binary()))
        return out.filter(pa.array(~table.column("target").to_numpy()))

    def finish(table: pa.Table) -> pa.Table:
        """Sum a chunk's texts over all buckets."""
        first = table.filter(table.column("counts").is_valid())
        counts = np.frombuffer(first.column("counts")[0].as_py(), np.int64)
        sums = np.frombuffer(first.column("sums")[0].as_py()).copy()
        for owner, gains in zip(table.column("owner").to_pylist(), table.column("gains").to_pylist()):
            sums[np.frombuffer(owner, np.uint16)] += np.frombuffer(gains)
        none = (counts == 0) | (not scored)
        return pa.table({"id": first.column("ids").combine_chunks().flatten(), "n_words": counts, "score": pa.array(sums / (counts + 1), mask=none)})

    columns = "bucket long, chunk long, target boolean, word binary, before binary, owner binary, ids array<{}>, counts binary, sums binary".format(kind)
    dealt = documents.select(F.col(text).alias("text"), F.col(id).alias("id")).mapInArrow(deal(False), columns)
    dealt = dealt.union(target.select(F.col(target_text).alias("text"), F.lit(None).cast(kind).alias("id")).mapInArrow(deal(True), columns))
    added = dealt.groupBy("bucket").applyInArrow(add_up, f"chunk long, ids array<{kind}>, counts binary, sums binary, owner binary, gains binary")
    return added.groupBy("chunk").applyInArrow(finish, f"id {kind}, n_words long, score double").withColumnRenamed("id", id)
