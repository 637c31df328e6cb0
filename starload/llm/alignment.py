"""How the tokens of two tokenizers line up in a corpus.

Every text is read by a byte-level tokenizer (A) and by a SentencePiece model
(B). Where tokens of both end at the same byte, the text is cut into groups;
an A and a B token whose bytes overlap are linked. How often two token ids are
linked in the whole corpus tells which tokens stand for each other.

Counting is external. Each task takes the links of a block of documents,
deals their distinct pairs out by the B id, and writes every share as a sorted
run, compressed with zstandard. A heap merges the runs of a share. The merged
order lists all partners of one B id together, so that a pair's count and the
highest count of its B id are known in the same pass, and both are sent back
to the blocks that hold the pair. Only distinct pairs of blocks travel to be
counted, so a pair that a third of all documents hold is no hot key.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starload.llm.storage import written
from starload.llm.tokens import BYTE_SPELLING

# A pair of ids is one number, the B id first.
A_BITS = 24
# Documents of a task are counted together up to so many bytes of text.
BLOCK_BYTES = 1 << 21
STRETCH = 1 << 20

# How byte-level models of this kind split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers start anew at a space or line end that follows anything but white space.
_START = re.compile(r"(?<=\S)[ \n]")
# The quick encoder cannot read longer runs of white space.
_LONG_SPACE = re.compile(r"\s{100000}")


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers under zstandard, their bytes sorted by place."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _packed_rising(numbers: np.ndarray) -> bytes:
    """Sorted numbers, as the steps from one to the next."""
    return _packed(np.diff(numbers, prepend=0))


def _unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


class Reader:
    """Reads texts with both tokenizers."""

    def __init__(self, a_model: str, b_model: bytes):
        self.slow_a = Tokenizer.from_str(a_model)
        self.slow_a.encode_special_tokens = True
        merged = json.loads(a_model)["model"]
        spelled = {chr(c): b for b, c in BYTE_SPELLING.items()}
        ranks = {bytes(map(spelled.__getitem__, name)): i for name, i in merged["vocab"].items() if set(name) <= spelled.keys()}
        made = [merged["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in merged["merges"]]
        if made != sorted(made):
            raise ValueError("ids must follow the order of the merges")
        special = {t["id"] for t in json.loads(a_model)["added_tokens"]}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks={k: i for k, i in ranks.items() if i not in special}, special_tokens={})
        self.a_sizes = np.zeros(self.slow_a.get_vocab_size(), np.int64)
        for name, i in ranks.items():
            self.a_sizes[i] = len(name)
        self.b = SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(r".\n|\n.|[^▁]▁", p) for p in pieces):
            raise ValueError("pieces that go on into a space or line end are not supported")
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Each id as written at the start of a group or side, and after another id.
        written = [f"{mark}{i}" for sizes, first in ((self.a_sizes, ";"), (self.b_sizes, "|")) for mark in (first, ",") for i in range(len(sizes))]
        self.names = np.array(written, "S")

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text under both tokenizers; none if it is empty or the pieces do not give it back."""
        a_ids, b_ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for stretch in _stretches(" " + text) if text else ():
            if len(stretch) > 100_000 and _LONG_SPACE.search(stretch):
                a = np.array(self.slow_a.encode(stretch, add_special_tokens=False).ids)
            else:
                a = self.a.encode_to_numpy(stretch, disallowed_special=())
            # A line end in front keeps the model from adding a space to the stretch itself.
            b = self.b.encode("\n" + stretch)[2:]
            if b"".join(map(self.b_bytes.__getitem__, b)) != stretch.encode():
                return a_ids[0], b_ids[0]
            a_ids.append(a.astype(np.int64))
            b_ids.append(np.array(b, np.int64))
        return np.concatenate(a_ids), np.concatenate(b_ids)


def _stretches(text: str) -> Iterator[str]:
    """A long text in parts that can be read one by one."""
    at = 0
    while at < len(text):
        cut = _START.search(text, at + STRETCH) if len(text) - at > STRETCH else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


_readers: dict[int, Reader] = {}


def _reader(models) -> Reader:
    """This worker's reader for a broadcast pair of models."""
    key = hash(models.value)
    if key not in _readers:
        _readers.clear()
        _readers[key] = Reader(*models.value)
    return _readers[key]


class Links:
    """The links of some texts laid end to end: for each, the places of its A and B token and whether it starts a group."""

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        # Between two ends of any kind, one token of each side goes on, and these two overlap.
        ends = np.sort(np.concatenate([a_ends * 2, b_ends * 2 + 1]))
        first = _starts(ends >> 1)
        last = np.append(first[1:], len(ends))[: len(first)] - 1
        a_end, b_end = ends[first] & 1 == 0, ends[last] & 1 == 1
        self.a = np.cumsum(a_end) - a_end
        self.b = np.cumsum(b_end) - b_end
        self.starts = np.concatenate([[True], (a_end & b_end)[:-1]])[: len(self.a)]


def _digests(reader: Reader, links: Links, a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups; ``counts`` has the tokens of each text on both sides."""
    first_a, first_b = links.a[links.starts], links.b[links.starts]
    a_sizes, b_sizes = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))
    # A group's A ids are written before its B ids.
    names = np.empty(len(a) + len(b), np.int64)
    more = np.ones(len(a), bool)
    more[first_a] = False
    names[np.arange(len(a)) + np.repeat(first_b, a_sizes)] = a + more * len(reader.a_sizes)
    more = np.ones(len(b), bool)
    more[first_b] = False
    names[np.arange(len(b)) + np.repeat(first_a + a_sizes, b_sizes)] = b + more * len(reader.b_sizes) + 2 * len(reader.a_sizes)
    out, at = [], 0
    for size in counts.tolist():
        groups = reader.names[names[at : at + size]].tobytes().translate(None, b"\0")
        out.append(hashlib.sha256(groups[1:]).hexdigest() if size else "")
        at += size
    return out


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _block(reader: Reader, number: int, rows: list, ids: list[tuple[np.ndarray, np.ndarray]], shares: int) -> Iterator[dict]:
    """One row with a block's documents and their pairs, and one for each share of its distinct pairs."""
    a, b = (np.concatenate(side) for side in zip(*ids))
    n_a, n_b = (np.array(list(map(len, side))) for side in zip(*ids))
    links = Links(np.cumsum(reader.a_sizes[a]), np.cumsum(reader.b_sizes[b]))
    owner = np.repeat(np.arange(len(rows)), n_a)[links.a]
    n_groups, n_links = (np.bincount(x, minlength=len(rows)) for x in (owner[links.starts], owner))
    linked = b[links.b] << A_BITS | a[links.a]
    pairs = np.unique(linked)
    place = np.searchsorted(pairs, linked)
    totals = np.bincount(place, minlength=len(pairs))
    # Pairs are listed share by share, each in the order of B and A ids.
    share = (pairs >> A_BITS) % shares
    order = np.argsort(share, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    records, times = np.unique(owner * len(pairs) + rank[place], return_counts=True)
    yield {
        "block": number, "rows": rows, **dict(zip(_COUNTS, (c.tolist() for c in (n_a, n_b, n_groups, n_links)))),
        "digests": _digests(reader, links, a, b, n_a + n_b), "pairs": _packed_rising(records), "times": _packed(times),
    }
    bounds = np.searchsorted(share[order], np.arange(shares + 1))
    for s in np.flatnonzero(np.diff(bounds) > 0).tolist():
        own = order[bounds[s] : bounds[s + 1]]
        yield {"block": number, "share": s, "pairs": _packed_rising(pairs[own]), "times": _packed(totals[own])}


def _run_codes(pairs: np.ndarray, run: int) -> Iterator[tuple[int, int]]:
    for at in range(0, len(pairs), 4096):
        yield from ((p, run) for p in pairs[at : at + 4096].tolist())


def merged_counts(runs: list[np.ndarray], times: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sorted run of pairs: the pairs' counts over all runs, and whether each is the highest of its B id."""
    total = sum(map(len, runs))
    merged = np.fromiter(heapq.merge(*(_run_codes(r, i) for i, r in enumerate(runs))), np.dtype((np.int64, 2)), total)
    pair, run = merged[:, 0], merged[:, 1]
    # Runs keep their order in the merge, so a stable sort by run finds each entry again.
    back = np.argsort(run, kind="stable")
    own = np.empty(total, np.int64)
    own[back] = np.concatenate(times)
    starts = _starts(pair)
    counts = np.add.reduceat(own, starts)
    sides = _starts(pair[starts] >> A_BITS)
    highest = np.repeat(np.maximum.reduceat(counts, sides), np.diff(sides, append=len(starts)))
    spread = np.repeat(np.arange(len(starts)), np.diff(starts, append=total))[back]
    ends = np.cumsum([len(r) for r in runs])[:-1]
    return list(zip(np.split(counts[spread], ends), np.split((counts == highest)[spread], ends)))


def _summed(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of 64-bit numbers by owner."""
    low = np.bincount(owner, values & 0xFFFFFF, size).astype(np.int64)
    return low + (np.bincount(owner, values >> 24, size).astype(np.int64) << 24)


def align(documents: DataFrame, a_model: str, b_model: bytes, id: str = "doc_id", text: str = "text", shares: int | None = None) -> DataFrame:
    """One row per document: how its tokens under two tokenizers line up, and how usual its links are in the corpus.

    ``a_model`` is the text of a byte-level BPE file and ``b_model`` the bytes
    of a SentencePiece model that adds a space in front. The columns are
    ``id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the
    links whose pair is the most frequent one of its B id, ties included;
    ``count_sum``, the corpus-wide counts of all links added up; and
    ``groups_sha256``, a digest of the groups.

    Null and empty texts, and texts that either tokenizer does not give back,
    have no tokens: zeros and an empty digest. Rows may repeat and ids be
    null; each row counts. Other columns are ignored. ``shares`` parts of the
    pairs are counted apart (the session's shuffle partitions by default).
    """
    spark = documents.sparkSession
    shares = shares or int(spark.conf.get("spark.sql.shuffle.partitions"))
    models = spark.sparkContext.broadcast((a_model, b_model))
    rows = documents.select(F.struct(F.col(f"`{id}`").alias("id")).alias("row"), F.monotonically_increasing_id().alias("number"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    lists = ", ".join(f"{c} array<long>" for c in _COUNTS)
    fields = f"block long, share int, rows array<{kind}>, {lists}, digests array<string>, pairs binary, times binary"

    def read(batches):
        reader, schema = _reader(models), None
        held, ids, size = [], [], 0

        def flush():
            return pa.RecordBatch.from_pylist(list(_block(reader, held[0][0], [r for _, r in held], ids, shares)), schema)

        for batch in batches:
            schema = schema or _arrow_schema(batch.schema.field("row").type)
            for row, number, value in zip(*batch.columns):
                value = value.as_py() or ""
                held.append((number.as_py(), row.as_py()))
                ids.append(reader.ids(value))
                size += len(value) + 64
                if size > BLOCK_BYTES:
                    yield flush()
                    held, ids, size = [], [], 0
        if held:
            yield flush()

    def count(key, table):
        runs = [_unpacked_rising(x.as_py()) for x in table["pairs"]]
        found = merged_counts(runs, [_unpacked(x.as_py()) for x in table["times"]])
        return pa.table({"block": table["block"], "share": table["share"], "counts": [_packed(c) for c, _ in found], "best": [_packed(b) for _, b in found]})

    def give_back(key, block, shares):
        shares = shares.sort_by("share")
        none = [np.empty(0, np.int64)]
        counts, best = (np.concatenate([*none, *(_unpacked(x.as_py()) for x in shares[c])]) for c in ("counts", "best"))
        records, times = _unpacked_rising(block["pairs"][0].as_py()), _unpacked(block["times"][0].as_py())
        size = len(block["rows"][0])
        owner, place = np.divmod(records, max(len(counts), 1))
        flat = lambda c: block[c].combine_chunks().flatten()
        return pa.table(
            {"row": flat("rows"), **{c: flat(c) for c in _COUNTS}, "n_best": _summed(owner, times * best[place], size),
             "count_sum": _summed(owner, times * counts[place], size), "groups_sha256": flat("digests")}
        )

    blocks = written(rows.mapInArrow(read, fields))
    counted = blocks.where("share is not null").select("block", "share", "pairs", "times").groupBy("share").applyInArrow(count, "block long, share int, counts binary, best binary")
    whole = blocks.where("share is null").drop("share").groupBy("block").cogroup(counted.groupBy("block"))
    longs = ", ".join(f"{c} long" for c in [*_COUNTS, "n_best", "count_sum"])
    found = whole.applyInArrow(give_back, f"row {kind}, {longs}, groups_sha256 string")
    return found.select(F.col("row.id").alias(id), *_COUNTS, "n_best", "count_sum", "groups_sha256")


def _arrow_schema(row: pa.DataType) -> pa.Schema:
    fields = {"block": pa.int64(), "share": pa.int32(), "rows": pa.list_(row), **{c: pa.list_(pa.int64()) for c in _COUNTS}}
    return pa.schema({**fields, "digests": pa.list_(pa.string()), "pairs": pa.binary(), "times": pa.binary()})
