"""Token alignment against a version that looks at each pair of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from starload.llm import alignment, queries

# Made-up texts: white space of all kinds, text that one tokenizer does not give back, special tokens as text.
TEXTS = [
    "The cat sat, on the mat.", "the cats' hats", "a  b ", " ", "\n\n x\t\ny", "ünï ＡＢ 　c", "a▁b", "<|endoftext|><s>", "", None,
    "the the the the the", "The cat sat, on the mat.", "it's\r\n\x00 end",
]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as a, open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _tokens(reader, text):
    """(id, start, end) of every token of both sides; none if their bytes are not those of the text."""
    spelled = {chr(c): b for b, c in alignment.BYTE_SPELLING.items()}
    a = [(i, bytes(map(spelled.get, reader.slow_a.id_to_token(i)))) for i in reader.slow_a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, reader.b_bytes[i]) for i in reader.b.encode(text)]
    sides = []
    for side in (a, b):
        if not text or b"".join(x for _, x in side) != (" " + text).encode():
            return [], []
        at, placed = 0, []
        for i, x in side:
            placed.append((i, at, at + len(x)))
            at += len(x)
        sides.append(placed)
    return sides


def _expected(reader, texts):
    links, rows = [], []
    for text in texts:
        a, b = _tokens(reader, text or "")
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)) for start, end in zip([0, *cuts], cuts)]
        rows.append([len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    counts, highest = Counter(p for x in links for p in x), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(*r[:4], sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x), r[4]) for r, x in zip(rows, links)]


@pytest.mark.parametrize("block", [1, alignment.BLOCK_BYTES])
def test_alignment_matches_all_token_pairs(spark, models, tmp_path, block, monkeypatch):
    texts = [*TEXTS, " ".join(t or "" for t in TEXTS if "▁" not in (t or "")) * 40]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "the cat", 1, "x"), (0, texts[0], 1, "x")]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, block long, row string").repartition(3).write.parquet(path)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    found = queries.token_alignment(spark, str(tmp_path))
    want = _expected(alignment.Reader(*models), [r[1] for r in rows])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(r[0], *w) for r, w in zip(rows, want)], key=str)


def test_long_texts_are_read_in_stretches(models, monkeypatch):
    reader = alignment.Reader(*models)
    text = " ".join(t for t in TEXTS if t and "▁" not in t) * 20
    whole = [x.tolist() for x in reader.ids(text)]
    monkeypatch.setattr(alignment, "STRETCH", 30)
    assert [x.tolist() for x in reader.ids(text)] == whole
    monkeypatch.undo()
    assert len(reader.ids("a" + "\n" * 1_200_000 + "b")[0]) > 2


def test_an_empty_table_gives_an_empty_one(spark, models):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *models).count() == 0
