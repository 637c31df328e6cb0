"""Quality rules run as a short-circuit cascade.

Each rule looks at one text and says whether to reject it. A sample shows what
each rule costs and how much it rejects; the cascade then runs the rules with
the most rejections per second first, and a text that one rule rejects is not
shown to the next. Every task samples its own texts, so no pass over the data
comes before the cascade. The order decides only how long the cascade takes,
never which texts it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import WORD, blocks, shingle_hashes, word_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
# Texts that a task tries every rule on before it orders them.
SAMPLE_TEXTS = 50


class Text:
    """One text with the measures that rules share, each computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.data = text or b""

    @cached_property
    def words(self) -> np.ndarray:
        return word_hashes(self.data)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        total = 0
        for block in blocks(self.data):
            starts, ends = word_spans(block)
            firsts = np.cumsum((np.frombuffer(block, np.uint8) & 0xC0) != 0x80)
            firsts = np.concatenate([[0], firsts])
            total += int((firsts[ends] - firsts[starts]).sum())
        return total

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.data.count(s) for s in (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS))))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [x for x in self.data.split(b"\n") if WORD.search(x)]

    @property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in 3-word windows that occur twice or more."""
        if self.n_words < 3:
            return 0
        _, which, counts = np.unique(shingle_hashes(self.words, 3), return_inverse=True, return_counts=True)
        again = counts[which] > 1
        inside = np.zeros(self.n_words, bool)
        for i in range(3):
            inside[i : i + len(again)] |= again
        return int(inside.sum())

    @cached_property
    def n_capitals(self) -> int:
        data = np.frombuffer(self.data, np.uint8)
        return int(((data >= ord("A")) & (data <= ord("Z"))).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


# The shares at which a text counts as junk.
RULES = (
    Rule("short", lambda t: t.n_words < 50),
    Rule("repeats", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("shouting", lambda t: 10 * t.n_capitals > 3 * t.word_chars),
    Rule("lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("long words", lambda t: t.word_chars > 20 * t.n_words),
)


def cascade_order(texts: Sequence[bytes | None], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on ``texts``, best first.

    Every rule sees every text afresh, so shared measures count as a cost of each.
    """
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        hits = sum(bool(rule.rejects(Text(t))) for t in texts)
        gain[rule.name] = hits / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def judge(documents: DataFrame, id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """One row per document: ``id``, ``kept``, ``rejected_by`` and the ``measures`` asked for.

    ``measures`` names numbers of :class:`Text`. ``rejected_by`` is the first
    rule of the cascade that rejected the text, null for kept ones. A null text
    counts as empty, which the standard rules reject as short. Rows are judged
    one by one, so repeated rows are each reported; other columns are ignored,
    and an empty table gives no rows. Each task orders the rules by
    ``sample_texts`` texts spread over its first batch.
    """

    def run(batches):
        order = None
        for batch in batches:
            if order is None and batch.num_rows:
                places = sorted({i * batch.num_rows // sample_texts for i in range(sample_texts)})
                order = cascade_order([t.as_py() for t in batch.column(1).take(pa.array(places)).cast(pa.large_binary())], rules)
            columns = [[] for _ in measures]
            rejected = []
            for value in batch.column(1).cast(pa.large_binary()):
                t = Text(value.as_py())
                rejected.append(next((r.name for r in order if r.rejects(t)), None))
                for column, name in zip(columns, measures):
                    column.append(getattr(t, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r is None for r in rejected]), pa.array(rejected, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                names=["id", "kept", "rejected_by", *measures],
            )

    kind = documents.schema[id].dataType.simpleString()
    schema = ", ".join([f"id {kind}, kept boolean, rejected_by string", *(f"{m} long" for m in measures)])
    return documents.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id)
