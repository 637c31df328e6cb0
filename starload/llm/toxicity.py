"""Toxicity scores from compression: which of two dictionaries shortens a text more.

zstandard trains one dictionary on the stretches of text that toxic texts use
and others do not, and one on those typical of ordinary texts; both are
followed by the same sample of ordinary language. Each window of a text is
compressed with both, and the bytes that the toxic dictionary saves over the
whole text are turned into a probability by a logistic curve fitted on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import saved
from starload.llm.words import mix

# The classifier is fitted on at most this many labelled texts of each class.
TOXIC_TEXTS = 1500
ORDINARY_TEXTS = 4500
# A text gives the dictionaries at most so many stretches of so many bytes, evenly spread over its length.
STRETCHES = 20
STRETCH_BYTES = 1000

WINDOW_WORDS = 24
GRAM = 6
BASE_BYTES = 12_000
TYPICAL_BYTES = 6_000


def _tidy(text: str | None) -> bytes:
    return b" " + b" ".join((text or "").encode().lower().split()) + b" "


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every run of six bytes, and the three bytes on either side of it."""
    data = np.frombuffer(b"   " + text + b"   ", np.uint8).astype(np.uint64)
    n = len(data) - GRAM - 5

    def number(start: int, size: int) -> np.ndarray:
        return sum((data[start + j : start + j + n] << np.uint64(8 * j) for j in range(size)), np.uint64(0))

    return number(3, GRAM), number(0, 3) | number(3 + GRAM, 3) << np.uint64(24)


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of six bytes with the number of distinct surroundings they occur in, so copied texts count once."""
    grams, around = _grams(b"\0".join(texts))
    _, first = np.unique(mix(grams) * np.uint64(31) + mix(around), return_index=True)
    return np.unique(grams[first], return_counts=True)


def _typical(texts: list[bytes], own: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Stretches of ``texts`` made of runs that are far more frequent in ``own`` than in ``other``."""
    grams, n = own
    at = np.searchsorted(other[0], grams).clip(max=len(other[0]) - 1)
    m = np.where(other[0][at] == grams, other[1][at], 0)
    mine, theirs = n.sum(), other[1].sum()
    expected = (n + m) * mine / (mine + theirs)
    good = grams[(n >= 5) & (n * theirs > 20 * m * mine) & (n - expected > 6 * np.sqrt(expected))]

    text = b"\0".join(texts)
    found = np.isin(_grams(text)[0], good)
    inside = np.zeros(len(text) + 2, np.int8)
    for j in range(GRAM):
        inside[j + 1 : j + 1 + len(found)] |= found
    edges = np.flatnonzero(np.diff(inside))
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2])]


def _trained(size: int, samples: list[bytes], segment: int) -> bytes:
    """A zstandard dictionary of the segments that the samples share."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=GRAM).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(dict.fromkeys(samples))[-size:]


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Literals stay raw and matches are long, so lengths differ only by what a dictionary holds.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=15, search_log=4, min_match=GRAM, target_length=1, strategy=zstandard.STRATEGY_FAST,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary).compress


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def savings(self) -> Callable[[str | None], np.ndarray]:
        """A function from a text to what the toxic dictionary saves: a constant, the mean, the most, and the share of windows."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def measure(text: str | None) -> np.ndarray:
            words = (text or "").encode().lower().split()
            saved = [0]
            for i in range(0, len(words), WINDOW_WORDS):
                window = b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" "
                saved.append(len(ordinary(window)) - len(toxic(window)))
            saved = np.array(saved[1:] or saved)
            return np.array([1.0, np.clip(saved.mean(), -3, 6), np.clip(saved.max(), 0, 8) / 4, (saved >= 3).mean()])

        return measure


def _fit_curve(features: np.ndarray, labels: np.ndarray, rate: float) -> np.ndarray:
    """Logistic regression by Newton's method, with the classes weighted to their rate among all labels."""
    weight = np.where(labels == 1, rate / max(labels.mean(), 1e-9), (1 - rate) / max(1 - labels.mean(), 1e-9))
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (p - labels)) + 0.1 * w
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(curvature, gradient)
    return w


def _dictionaries(plain: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary."""
    n_plain, n_toxic = _contexts(plain), _contexts(toxic)
    own = [_trained(TYPICAL_BYTES, _typical(*c), 32) for c in ((toxic, n_toxic, n_plain), (plain, n_plain, n_toxic))]
    shared = _trained(BASE_BYTES, [t[i : i + 300] for t in plain for i in range(0, len(t), 300)], 64)
    # Of equal length, so that the shared part lies at the same place in both.
    size = max(16, *map(len, own))
    return own[0].rjust(size, b"\0") + shared, own[1].rjust(size, b"\0") + shared


def _measured(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``savings`` of every row's whole text, next to its ``id``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        measure = shared.value.savings()
        for batch in batches:
            found = pa.array([measure(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "savings"])

    return rows.select("id", "text").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, savings array<double>")


def train(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on a bounded, random sample of labelled documents.

    ``labels`` has the id and a label of 0 or 1; rows with a null in either are
    left out. Half of the sample makes the dictionaries; the curve comes from
    the whole texts of the other half. Without documents of both classes in
    both halves, every text scores the share of ones among all labels.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    count, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("label = 1").orderBy(*order).limit(TOXIC_TEXTS).union(known.where("label = 0").orderBy(*order).limit(ORDINARY_TEXTS))
    unseen = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 1
    sample = saved(documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").withColumn("unseen", unseen))

    def stretches(batches):
        for batch in batches:
            out = []
            for value in batch.column(0):
                tidy = _tidy(value.as_py())
                if len(tidy) > STRETCHES * STRETCH_BYTES:
                    tidy = b"\0".join(tidy[i : i + STRETCH_BYTES] for i in np.linspace(0, len(tidy) - STRETCH_BYTES, STRETCHES).astype(int))
                out.append(tidy)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column(1)], names=["text", "label"])

    rate = float(ones) / max(count, 1)
    flat = np.array([np.log((rate + 1e-3) / (1 - rate + 1e-3)), 0, 0, 0])
    rows = sorted((r.label, bytes(r.text)) for r in sample.where("not unseen").select("text", "label").mapInArrow(stretches, "text binary, label int").collect())
    classes = [[t for y, t in rows if y == k] for k in (0, 1)]
    if not all(classes):
        return ToxicityModel(b" " * 16, b" " * 16, flat)
    model = ToxicityModel(*_dictionaries(*classes), flat)
    tests = sample.where("unseen").select(F.struct("id", "label").alias("id"), "text")
    found = sorted((r.id.label, *r.savings) for r in _measured(tests, model).collect())
    if {r[0] for r in found} != {0, 1}:
        return ToxicityModel(b" " * 16, b" " * 16, flat)
    found = np.array(found)
    return ToxicityModel(model.toxic, model.ordinary, _fit_curve(found[:, 1:], found[:, 0], rate))


def score(documents: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``score``, the probability that its text is toxic.

    The whole text counts, and only the text. Null and empty texts score as a
    text in which nothing toxic was found, and a table without rows gives none.
    Rows are scored one by one, so repeated rows are each reported; other
    columns are ignored.
    """
    found = _measured(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), model)
    sum_of = sum((F.col("savings")[i] * float(w) for i, w in enumerate(model.weights)), F.lit(0.0))
    return found.select(F.col("id").alias(id), (1 / (1 + F.exp(-sum_of))).alias("score"))
