"""Finding personal data in texts: exact patterns, and a tagger for what they miss.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by their form. A character tagger (:mod:`starload.llm.tagger`),
trained on labelled spans in many spellings, adds further spans, such as
account numbers without a valid check digit and access tokens. Long texts are
tagged in overlapping windows; each character takes its tag from the window in
which it lies farthest from an edge, so a span may cross windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tagger import Tagger, decode, symbols, train

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

WINDOW = 256
MARGIN = 24
LANES = 1024
BACKGROUND_TEXTS = 400


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def patterns(text: str) -> list[Span]:
    """Spans of the four kinds that have an exact form; of one kind, none overlap."""
    found: list[Span] = []
    # A mailbox starts after the last address, or after the last sign that had no mailbox.
    free = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = free + len(text[free : m.start()].rstrip(_MAILBOX))
        free = m.start() + 1
        if start < m.start():
            free = m.end()
            found.append((start, free, "email"))
    if _DIGIT.search(text):
        found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if 14 <= len(m[0]) and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _example(rng: random.Random) -> str:
    """A made-up piece of personal data, in one of many spellings."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    kind = rng.randrange(5)
    if kind == 0:
        return word() + rng.choice(["", ".", "_", "-", "."]) + rng.choice([word(), digits(2)]) + "@" + word() + rng.choice(["", digits(1)]) + "." + rng.choice(["com", "org", "net", "example.com", "co.uk", "de", "fr"])
    if kind == 1:
        return ".".join(str(rng.randint(1, 255)) for _ in range(4))
    if kind == 2:
        return rng.choice([digits(16), digits(16), digits(15), rng.choice(" -").join(digits(4) for _ in range(4))])
    if kind == 3:
        gap = rng.choice(" -.")
        return rng.choice([f"+{rng.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{rng.randint(1, 99)}{gap}{digits(3)}{gap}{digits(3)}{gap}{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}"])
    return "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 40, 64])))


def _harmless(rng: random.Random) -> str:
    """Numbers and marks that are not personal data."""
    n = rng.randint(1, 2100)
    return rng.choice([f"version {n % 9}.{n % 7}", f"{n}", f"{n},{n % 900 + 100}", f"{n % 28 + 1}.{n % 12 + 1}.", f"{n % 100}%", f"20{n % 30:02d}-{n % 12 + 1:02d}-{n % 28 + 1:02d}", f"${n}.{n % 90 + 10}", "***", "&&&", "| ", "!!", f"#{n % 50}", "= \"", "@"])


def _lessons(texts: list[str], batches: int, lanes: int = 64, steps: int = 60) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of the texts with made-up personal data and harmless numbers put between words."""
    rng = random.Random(7)
    texts = [t for t in texts if len(t) > 20 and not _DIGIT.search(t) and "@" not in t] or ["the quick brown fox jumps over the lazy dog. "]
    for _ in range(batches):
        x, y = np.full((steps, lanes), ord(" "), np.uint8), np.zeros((steps, lanes), np.int64)
        for lane in range(lanes):
            text = rng.choice(texts)
            at = rng.randrange(len(text))
            words = text[at : at + steps].split(" ")
            place = rng.randrange(len(words) + 1)
            private = rng.random() < 0.7
            extra = _example(rng) if private else _harmless(rng)
            before = " ".join([*words[:place], ""])[-rng.randint(1, steps - 8) :]
            tail = rng.choice(["", "", ".", ",", "###", "!!", '"']) + " " + " ".join(words[place:])
            line = symbols((before + extra + tail)[:steps])
            x[: len(line), lane] = line
            if private:
                y[len(before) : len(before) + len(extra), lane] = 2
                y[len(before), lane] = 1
        yield x, y


def fit(documents: DataFrame, text: str = "text", batches: int = 300) -> Tagger:
    """Train a tagger on made-up spans set in a bounded sample of the documents' own language."""
    sample = documents.select(F.substring(text, 1, 5000)).where(F.length(text) > 200).limit(BACKGROUND_TEXTS)
    lines = sorted({line for r in sample.collect() for line in r[0].split("\n")})
    return train(_lessons(lines, batches))


def _tags(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """The tag of every character of each text, from overlapping windows."""
    step = WINDOW - 2 * MARGIN
    out, windows, owners = [], [], []
    for k, text in enumerate(texts):
        x = symbols(text)
        n = max(1, -(-(len(x) - 2 * MARGIN) // step))
        padded = np.full((n - 1) * step + WINDOW, ord(" "), np.uint8)
        padded[: len(x)] = x
        windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step])
        owners.append(n)
        out.append(np.zeros(len(padded), np.int8))
    lanes = np.concatenate(windows)
    tags = np.empty(lanes.shape, np.int8)
    for i in range(0, len(lanes), LANES):
        tags[i : i + LANES] = decode(tagger, np.ascontiguousarray(lanes[i : i + LANES].T)).T
    at = 0
    for row, n, text in zip(out, owners, texts):
        own = tags[at : at + n]
        at += n
        if own.any():
            row[:MARGIN] = own[0, :MARGIN]
            for i in range(n):
                row[i * step + MARGIN : i * step + WINDOW] = own[i, MARGIN:]
    return [row[: len(text)] for row, text in zip(out, texts)]


def _kind(span: str) -> str | None:
    """What a tagged span is, or None where it has no digit or sign to tell by."""
    digits = len(_DIGIT.findall(span))
    if re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", span):
        return "email"
    if re.fullmatch(r"[0-9a-zA-Z_-]{24,}", span) and re.search("[a-zA-Z]", span) and digits > 4:
        return "secret"
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span):
        return "ip"
    if re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", span):
        return "card" if digits in range(14, 20) and span[0] not in "+(" else "phone" if digits in range(9, 14) else None
    return None


def _tagged(tags: np.ndarray, text: str) -> Iterator[Span]:
    edge = np.flatnonzero((tags == 1) | ((tags == 2) & (np.concatenate([[0], tags[:-1]]) == 0)))
    for start in edge.tolist():
        end = start + 1
        while end < len(tags) and tags[end] == 2:
            end += 1
        # A tagger may miss a character at either end of a word; spans are whole words without outer marks.
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        word = text[start:end]
        start += len(word) - len(word.lstrip("\"'<[{=:,;.*#$%&!| \n\t"))
        word = text[start:end].rstrip("\"'>]}=:,;.*#$%&!?| \n\t")
        if kind := _kind(word):
            yield start, start + len(word), kind


def personal_data(documents: DataFrame, tagger: Tagger, id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``id``, the columns to ``keep``, and ``spans`` by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``exact``: whether a pattern found it. The tagger's spans never
    overlap those of patterns or each other. Whole texts are searched; null
    and empty ones have no spans. Rows are searched one by one, so repeated
    rows are each reported.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or "" for t in batch.column(0).to_pylist()]
            rows = []
            for tags, t in zip(_tags(shared.value, texts), texts):
                exact = patterns(t)
                spans = [(*s, True) for s in exact]
                if tags.any():
                    end = 0
                    for s in _tagged(tags, t):
                        if s[0] >= end and all(s[1] <= e[0] or s[0] >= e[1] for e in exact):
                            spans.append((*s, False))
                            end = s[1]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"start": a, "end": b, "kind": k, "exact": e} for a, b, k, e in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(rows, kind)], names=[*batch.schema.names[1:], "spans"])

    columns = list(dict.fromkeys([id, *keep]))
    source = documents.select(F.col(text).alias("_text"), *columns)
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(run, f"{kinds}, spans array<struct<start: long, end: long, kind: string, exact: boolean>>")


def redacted(text: F.Column, spans: F.Column) -> F.Column:
    """The text with each span replaced by its kind in angle brackets."""
    # The fold carries the text so far and where the last span ended.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    def add(acc, s):
        before = F.substring(text, (acc["at"] + 1).cast("int"), F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int"))
        new = F.concat(acc["out"], before, F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.when(s["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

    finish = lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
