"""Current rows: newest record per key, order-independent and idempotent."""

import datetime as dt
import random

from starload.operators.current import latest_per_key, merge_current

SCHEMA = "ID string, data_as_of timestamp_ntz, batch_date date, v string"
T = dt.datetime
D = dt.date


def _rows():
    return [
        ("a", T(2024, 1, 1), D(2024, 11, 1), "old"),
        ("a", T(2024, 1, 2), D(2024, 11, 2), "new"),
        ("a", None, D(2024, 11, 3), "no version"),
        ("b", T(2024, 1, 1), D(2024, 11, 1), "first"),
        ("b", T(2024, 1, 1), D(2024, 11, 5), "later file"),
        ("c", None, D(2024, 11, 1), "x"),
        ("c", None, D(2024, 11, 2), "y"),
        ("d", T(2024, 2, 1), D(2024, 11, 1), "same"),
        ("d", T(2024, 2, 1), D(2024, 11, 1), "same"),
        (None, T(2030, 1, 1), D(2024, 11, 1), "no id"),
    ]


def test_rule(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = {r.ID: r.v for r in latest_per_key(df, "ID", "data_as_of", "batch_date").collect()}
    assert got == {"a": "new", "b": "later file", "c": "y", "d": "same"}


def test_one_by_one_equals_all_at_once_and_is_idempotent(spark):
    rows = _rows()
    batches = sorted({r[2] for r in rows})
    all_at_once = latest_per_key(spark.createDataFrame(rows, SCHEMA), "ID", "data_as_of", "batch_date")
    current = spark.createDataFrame([], SCHEMA)
    order = batches[:]
    random.Random(7).shuffle(order)
    for b in order:
        batch = spark.createDataFrame([r for r in rows if r[2] == b], SCHEMA)
        current = merge_current(current, batch, "ID", "data_as_of", "batch_date")
    again = merge_current(current, spark.createDataFrame([r for r in rows if r[2] == batches[0]], SCHEMA), "ID", "data_as_of", "batch_date")
    want = sorted(all_at_once.collect())
    assert sorted(current.collect()) == want
    assert sorted(again.collect()) == want
