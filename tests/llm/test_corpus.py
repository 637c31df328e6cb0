"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starload.llm import exact_dedup, jaccard_join, lm_score, packing, pieces, pii, quality, sharding, tagger, toxicity, warc

SCHEMA = "doc_id long, text string, id string, set long, key string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, nulls, blanks and a long one."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 60, 120]))) for _ in range(25)]
    near = [" ".join("new" if rng.random() < 0.01 else w for w in base[i % 5].split()) for i in range(40)]
    return [*base, *base[:6], *near, None, "", " \t\n", "É é\x0bÉ", " ".join(rng.choices(words, k=20_000)), base[3].upper().replace(" ", "\n ")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The other columns have names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, texts, width, percent):
    sets = [_shingles(t, width) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    rows = jaccard_join.near_duplicates(documents, width=width, percent=percent).collect()
    assert sorted(map(tuple, rows)) == [(i, len(sets[i]), component[i]) for i in range(len(texts))]


def test_no_pair_of_sets_is_compared_twice(documents, monkeypatch):
    compared, verified = [], jaccard_join._verified

    def noted(pairs, *rest):
        compared.extend(tuple(sorted((r.a, r.b))) for r in pairs.collect())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", noted)
    jaccard_join.near_duplicates(documents, width=1, percent=40).collect()
    assert compared and len(compared) == len(set(compared))


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = sorted((i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(documents).collect())) == want


def test_one_text_over_many_ranges_is_one_group(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, concat('t', id), 'same') as text")
    kept = exact_dedup.exact_duplicates(rows).where("group_size > 1").collect()
    assert len(kept) == 4900 and {(r.keep_id, r.group_size) for r in kept} == {(1, 4900)} and sum(r.kept for r in kept) == 1


def test_shards_are_even_and_keep_most_documents_when_grown(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")
    path = str(tmp_path / "map")
    first = {r.doc_id: r for r in sharding.shard_documents(rows, path, 8).collect()}
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(rows, path, 9).collect()}
    loads, slots = defaultdict(int), defaultdict(list)
    for r in first.values():
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(loads.values()) - min(loads.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(grown.values()) == set(range(9))
    assert sum(first[i].shard != s for i, s in grown.items()) < len(grown) * 0.2
    assert sorted(r[0] for r in spark.read.parquet(path).select("version").distinct().collect()) == [1, 2]


def test_archives_round_trip_with_records_inside_payloads(spark, tmp_path):
    # A made-up record that a page quotes.
    record = warc.MARK + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "u", "é" * 50), (2, None, "a" + record * 2 + "b"), (3, "u\r\n", None), (4, "u", record), (5, "u", "b" * 2000), (6, "u", "b" * 2000), (7, "u", warc.MARK * 2)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = {r.headers["warc-record-id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {k: bytes(r.payload).decode() for k, r in found.items()} == {f"<urn:page:{i}>": "" if i == 5 else h or "" for i, _, h in pages}
    assert found["<urn:page:5>"].headers["warc-refers-to"] == "<urn:page:6>"


def test_quality_rules_keep_plain_text(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(1, plain), (2, plain.replace(" ", "### ")), (3, plain.upper()), (4, "too short"), (5, None), (6, "the same line\n" * 40)]
    judged = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), measures=["n_words", "n_dup_lines"]).collect()}
    assert [i for i, r in judged.items() if r.kept] == [1]
    assert judged[6].n_dup_lines == 39 and judged[5].n_words == 0


def test_quality_cascade_runs_cheap_strict_rules_first(spark):
    seen = []
    rules = [quality.Rule("idle", lambda t: False), quality.Rule("slow", lambda t: seen.append(sum(range(200_000))) is None), quality.Rule("quick", lambda t: True)]
    assert [r.name for r in quality.cascade_order([b"a b", None] * 5, rules)] == ["quick", "slow", "idle"]
    rows = [(i, "x" if i % 2 else None) for i in range(300)] + [(None, "x"), (1, "x")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), rules=[rules[0], rules[2]]).collect()
    assert len(judged) == len(rows) and {r.rejected_by for r in judged} == {"quick"}


def test_tagger_gradient_and_patterns(monkeypatch):
    monkeypatch.setattr(tagger, "LARGEST_SLOPE", 1e9)
    rng = np.random.default_rng(0)
    model, x, y = tagger.Tagger.new(rng), rng.integers(0, 128, (7, 5)).astype(np.uint8), rng.integers(0, 3, (7, 5))
    slopes, _ = tagger.gradient(model, x, y)
    for part, slope in zip(model.parts()[2:], slopes[2:]):
        at = tuple(0 for _ in part.shape)
        part[at] += 0.01
        up = tagger.gradient(model, x, y)[1]
        part[at] -= 0.02
        assert (up - tagger.gradient(model, x, y)[1]) / 0.02 == pytest.approx(slope[at], abs=1e-2)
        part[at] += 0.01
    # Made-up addresses and numbers.
    text = "@a.b@c.d 300.1.1.1 or 1.2.3.4 or 4111 1111 1111 1111 or +1 (555) 123-4567"
    assert [(text[a:b], k) for a, b, k in pii.patterns(text)] == [
        ("a.b@c.d", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 123-4567", "phone")
    ]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(3000)]

    def text(toxic, length=200):
        return " ".join(rng.choice(["qwzxkj", "vvbqpz"]) if toxic and rng.random() < 0.05 else rng.choice(words) for _ in range(length))

    labels = {i: int(i % 4 == 3) for i in range(600)}
    rows = [(i, text(y)) for i, y in labels.items()]
    # Long texts that are toxic only in their last part.
    rows += [(600 + i, text(0, 6000) + " " + text(1, 1000)) for i in range(5)] + [(700, None), (701, ""), (None, "x"), (700, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    known = [(i, y) for i, y in labels.items() if i < 400] + [(None, 1), (1, None), (999, 1), (600, 1)]
    model = toxicity.train(documents, spark.createDataFrame(known, "doc_id long, toxic int"))
    found = toxicity.score(documents, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    held_out = {k: [scores[i] for i, y in labels.items() if i >= 400 and y == k] for k in (0, 1)}
    assert np.mean([a > b for a in held_out[1] for b in held_out[0]]) > 0.95
    assert min(scores[600 + i] for i in range(1, 5)) > np.median(held_out[0]) and scores[700] == scores[701] < 0.3


def test_packing_is_whole_and_tight(spark):
    items = spark.range(9000).selectExpr("id as item", "1 + pmod(xxhash64(id), 2048) as length")
    rows = packing.pack(items).join(items, "item").collect()
    assert len(rows) == 9000
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048
    lengths = sorted((r.length for r in rows), reverse=True)
    assert len(sequences) <= 1.01 * len(packing.best_fit(lengths, list(range(len(lengths))), 2048))


def test_pieces_take_the_best_path_and_decode(spark, documents, texts):
    # A made-up model of a few pieces.
    names = ["<unk>", "▁", "a", "b", "ab", "▁a", "▁ab", "ba", "bab"] + [f"<0x{i:02X}>" for i in range(256)]
    scores = [0.0, -2, -3, -3, -4, -2.5, -7, -4.5, -6.5] + [0.0] * 256
    model = pieces.PieceModel(names, scores, [0 < i < 9 for i in range(len(names))], {i: i + 9 for i in range(256)}, 0)
    encoder = pieces.Encoder(model)

    def best(s):
        return 0.0 if not s else max((scores[i] + best(s[len(n) :]) for i, n in enumerate(names[:9]) if i and s.startswith(n)), default=-1e9)

    for word in ("ab", "abab", "babab", "aabba"):
        assert sum(scores[i] for i in encoder.encode(word)) == best("▁" + word)
    want = {i: t or "" for i, t in enumerate(texts)}
    back = pieces.decode_documents(pieces.encode_documents(documents, model), model).collect()
    assert {r.doc_id: r.text for r in back} == want
    assert {r.doc_id: r.back for r in pieces.encode_documents(documents, model, decoded="back").collect()} == want
    # A long text without spaces is read but not remembered.
    encoder.encode("ab" * 100_000)
    assert max(map(len, encoder)) <= pieces.KEPT_LENGTH


def test_scores_prefer_the_target(spark):
    target = spark.createDataFrame([("the cat sat on the mat",)] * 20, "text string")
    rows = [(1, "the cat sat"), (2, "stock prices fell"), (3, None)] + [(i, "stock prices fell on the day") for i in range(4, 40)]
    found = {r.doc_id: r.score for r in lm_score.score(spark.createDataFrame(rows, "doc_id long, text string"), target, size=64).collect()}
    assert found[1] > found[2] and found[3] is None


@pytest.mark.parametrize("size", [64, lm_score.BUCKET_WORDS])
def test_scores_count_every_word(spark, documents, texts, size):
    def bigrams(text):
        words = (text or "").encode().lower().split()
        return list(zip([None, *words], [*words, None])) if words else []

    wanted = [texts[3], texts[4], None, "only here"]
    models = [Counter(p for t in side for p in bigrams(t)) for side in (wanted, texts)]
    words = [Counter(w for _, w in m.elements()) for m in models]
    total, vocabulary = words[0].total(), len(words[0] | words[1])

    def loss(k, pair):
        scale = total / words[k].total()
        single = (words[k][pair[1]] * scale + 1) / (total + vocabulary)
        return -math.log((models[k][pair] * scale + lm_score.SMOOTHING * single) / (words[k][pair[0]] * scale + lm_score.SMOOTHING))

    want = {i: (len(p) - 1, sum(loss(1, x) - loss(0, x) for x in p) / len(p)) if (p := bigrams(t)) else (0, None) for i, t in enumerate(texts)}
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    rows = lm_score.score(documents, target, size=size).collect()
    assert len(rows) == len(texts) and {r.doc_id: (r.n_words, r.score and pytest.approx(r.score)) for r in rows} == want


def test_rare_words_count_in_scores(spark):
    # 3,000 words are more frequent in the target than the one that tells the documents apart.
    target = spark.createDataFrame([(" ".join(f"w{i} w{i}" for i in range(3000)) + " rare",)], "text string")
    rows = spark.createDataFrame([(1, "w1 rare"), (2, "w1 other"), (None, "w1 rare"), (2, "w1 other")], "doc_id long, text string")
    found = lm_score.score(rows, target).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 4 and scores[1] == scores[None] > scores[2]


def test_empty_tables(spark, nothing, tmp_path):
    model = toxicity.train(nothing, nothing.selectExpr("doc_id", "1 as toxic"))
    assert jaccard_join.near_duplicates(nothing).count() == 0
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert sharding.shard_documents(nothing, str(tmp_path / "map")).count() == 0
    assert quality.judge(nothing).count() == 0
    assert lm_score.score(nothing, nothing).count() == 0
    assert toxicity.score(nothing, model).count() == 0
    assert packing.pack(spark.createDataFrame([], "item long, length long")).count() == 0
