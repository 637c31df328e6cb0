"""Encoding and decoding texts with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At each character
it follows its output links to every piece that ends there, and each of them
relaxes the best score of a path to that point (Viterbi). The result is the
segmentation with the highest total score, as unigram models define it; for a
model that was trained by merges this can differ from replaying the merges.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# No piece goes on from a letter into a space, so a text splits in front of its spaces.
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0
PART_ROWS = 500
# A worker remembers so many chunks, none of them longer than this.
KEPT_CHUNKS, KEPT_LENGTH = 800_000, 40


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    usable: list[bool]
    bytes: dict[int, int]  # byte to piece
    unknown: int


def load(path: str) -> PieceModel:
    """The pieces of a model file that the driver can read."""
    sp = SentencePieceProcessor(model_file=path)
    ids = range(sp.get_piece_size())
    pieces = [sp.id_to_piece(i) for i in ids]
    usable = [not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)) for i in ids]
    crossing = [p for p, u in zip(pieces, usable) if u and re.search(f"[^{SPACE}]{SPACE}", p)]
    if crossing:
        raise ValueError(f"pieces that go on into a space are not supported: {crossing[:3]}")
    return PieceModel(pieces, [sp.get_score(i) for i in ids], usable, {int(pieces[i][3:-1], 16): i for i in ids if sp.is_byte(i)}, sp.unk_id())


class Encoder(dict):
    """The ids (as 32-bit numbers) of each chunk of text, found when first asked for."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(model.pieces):
            if model.usable[i]:
                self.automaton.add_word(piece, (len(piece), i, model.scores[i]))
        self.automaton.make_automaton()
        self.unknown_score = min(s for s, u in zip(model.scores, model.usable) if u) - UNKNOWN_PENALTY

    def __missing__(self, chunk: str) -> bytes:
        size = len(chunk)
        best, back = [0.0] + [-np.inf] * size, [(0, -1)] * (size + 1)
        reached = 0

        def settle(end: int) -> None:
            # Characters at which no path ends are taken as unknown ones.
            for i in range(reached + 1, end + 1):
                if best[i - 1] + self.unknown_score > best[i]:
                    best[i], back[i] = best[i - 1] + self.unknown_score, (i - 1, -1)

        for last, (length, piece, score) in self.automaton.iter(chunk):
            if last > reached:
                settle(last)
                reached = last
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (last + 1 - length, piece)
        settle(size)
        ids: list[int] = []
        while size:
            start, piece = back[size]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.model.bytes.get(b, self.model.unknown) for b in reversed(chunk[start:size].encode())] if self.model.bytes else [self.model.unknown]
            size = start
        found = np.array(ids[::-1], np.int32).tobytes()
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        chunks = _CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)


def _spelled(model: PieceModel) -> list[bytes]:
    """The bytes that each piece stands for."""
    out = [p.encode() for p in model.pieces]
    for b, i in model.bytes.items():
        out[i] = bytes([b])
    return out


_encoders: dict[str, Encoder] = {}


def _encoder(key: str, model: PieceModel) -> Encoder:
    """This worker's encoder of a model, by the name it was broadcast under."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(model)
    return _encoders[key]


def _texts(spelled: pa.Array, ids: pa.Array) -> list[str]:
    """The text that each list of pieces stands for."""
    # The pieces' bytes lie one after the other, so a text is one stretch of them.
    joined = spelled.take(ids.flatten())
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False), dtype=np.int64)])
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    data = memoryview(joined.buffers()[2] or b"")
    return [str(data[a:b], "utf-8", "replace").replace(SPACE, " ")[1:] for a, b in pairwise(starts[ends].tolist())]


def encode_documents(documents: DataFrame, model: PieceModel, id: str = "doc_id", text: str = "text", decoded: str | None = None) -> DataFrame:
    """One row per document: ``id`` and ``ids``, its pieces. Null and empty texts have none; other columns are ignored.

    Of segmentations with the same score, the one whose last piece is longest
    is taken. ``decoded`` names a further column for the text that the pieces
    give back. Rows may repeat and ids be null; an empty table gives an empty
    one.
    """
    shared, key = documents.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(batches):
        encoder, spelled = _encoder(key, shared.value), pa.array(_spelled(shared.value), pa.large_binary())
        for batch in batches:
            # In small parts, as a batch may hold very long texts.
            for at in range(0, len(batch), PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                ids = pa.array([encoder.encode(t.as_py() or "") for t in part.column(1)], pa.list_(pa.int32()))
                back = pa.array(_texts(spelled, ids) if decoded else [None] * len(part), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, back], names=["id", "ids", "back"])

    kind = documents.schema[id].dataType.simpleString()
    found = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, ids array<int>, back string")
    return found.select(F.col("id").alias(id), "ids", *([F.col("back").alias(decoded)] if decoded else []))


def decode_documents(encoded: DataFrame, model: PieceModel, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: ``id`` and the ``text`` of its pieces.

    Null ids count as none. A U+2581 in the encoded text comes back as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        spelled = pa.array(_spelled(shared.value), pa.large_binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_texts(spelled, batch.column(1)), pa.string())], names=["id", "text"])

    kind = encoded.schema[id].dataType.simpleString()
    return encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids")).mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id)
