"""Dense surrogate keys without a single-partition window."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starload.operators.keys import key_new_members, new_members, with_row_index


@settings(max_examples=15, deadline=None)
@given(rows=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=12), start=st.integers(min_value=1, max_value=10**12))
def test_row_index_is_dense_for_any_partitioning(spark, rows, parts, start):
    df = spark.range(rows).repartition(parts)
    keyed = with_row_index(df, "k", start).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(start, start + rows))
    assert sorted(r.id for r in keyed) == list(range(rows))


def test_repeated_rows_get_distinct_keys(spark):
    df = spark.createDataFrame([("a",)] * 50 + [(None,)] * 5, "v string").repartition(4)
    keys = [r.k for r in with_row_index(df, "k", 1).collect()]
    assert len(set(keys)) == 55


def test_new_members_exact_match(spark):
    existing = spark.createDataFrame([(1, "B04"), (2, "b03")], "_table_id long, m string")
    # Members differ by case and a trailing space: each is its own member.
    cands = spark.createDataFrame([("B04",), ("B04 ",), ("b03",), ("B03",), (None,), ("B04 ",)], "m string")
    fresh = new_members(cands, existing, "m")
    assert sorted(r.m for r in fresh.collect()) == ["B03", "B04 "]
    keyed = key_new_members(fresh, "m", "_table_id", 3).collect()
    assert sorted(r._table_id for r in keyed) == [3, 4]
