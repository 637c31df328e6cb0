"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, window int"


def _expected(rows):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), k) for i, v, k, _ in rows
              if None not in (i, v, k) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, k in usable:
        if i % 50 == 0:
            scored = sorted((-int(v[: len(w)] @ w[: len(v)]), j, m) for j, w, m in usable if j != i)
            for p, j, _ in [x for x in scored if x[2] == k][:5]:
                close = [x for x in scored if x[2] != k and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(close, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12)) / 4
    near = [(i, (centres[i % 4] + rng.normal(size=12) / 8).tolist(), int(rng.integers(0, 3)), 0) for i in range(400)]
    # One vector that a third of the rows share, and odd ones.
    copies = [(1000 + i, near[50][1], i % 2, 0) for i in range(200)]
    odd = [(2000, None, 1, 0), (2050, near[1][1], None, 0), (2100, [0.0] * 12, 1, 0), (2101, [float("nan")] * 12, 1, 0), (2102, [None] * 12, 1, 0),
           (None, near[0][1], 1, 0), (2150, near[2][1][:5], 1, 0), (2151, [], 1, 0)]
    return near + copies + odd


@pytest.mark.parametrize("anchors_in_block", [5, hard_negatives.ANCHORS_IN_BLOCK])
def test_every_anchor_has_its_first_negatives(spark, rows, anchors_in_block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", anchors_in_block)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0, id="vec_id")
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_the_index_leaves_out_covered_dimensions_and_misses_no_pair():
    rng = np.random.default_rng(1)
    rows, anchors = ((rng.normal(size=(n, 24)) * np.linspace(90, 2, 24)).astype(int).astype(np.float32) for n in (300, 40))
    scores = anchors.astype(int) @ rows.astype(int).T
    threshold = int(np.quantile(scores, 0.98))
    index = hard_negatives.Index(rows, anchors, threshold)
    assert index.sizes.max() < 24
    a, r, found = index.search(slice(0, 40), np.full(40, threshold))
    assert sorted(zip(a.tolist(), r.tolist(), found.tolist())) == [(i, j, int(scores[i, j])) for i, j in np.argwhere(scores >= threshold).tolist()]


def test_tables_without_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, 0)], SCHEMA)
    for table in (nothing, one):
        assert hard_negatives.mine(table, F.col("vec_id") % 50 == 0, id="vec_id").count() == 0
