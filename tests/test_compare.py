"""Differences between tables, changed fields and forecasts on made-up rows."""

import datetime as dt
from collections import Counter

from starload import jobs, tables
from starload.operators.compare import row_differences
from starload.operators.profile import field_changes
from starload.plans.staffing import demand_forecast


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lost_doubled_and_changed_rows_are_found(spark):
    schema = "day int, id string, a string, b string, p struct<x double, y double>"
    left = [(1, "lost", "x", None, (1.0, 2.0)), (1, "kept", "x", None, None), (1, "kept", "x", None, None), (1, "swapped", None, "x", None), (2, "doubled", "x", "y", None), (2, None, "x", "y", None), (3, "halved", "x", "y", None), (3, "halved", "x", "y", None)]
    right = [(1, "kept", "x", None, None), (1, "kept", "x", None, None), (1, "swapped", "x", None, None), (2, "doubled", "x", "y", None), (2, "doubled", "x", "y", None), (2, None, "x", "Y", None), (3, "halved", "x", "y", None), (4, "new", None, None, None)]
    want = [(1, "lost", 1, 0, 1, 0), (1, "swapped", 1, 1, 1, 1), (2, "doubled", 1, 2, 0, 1), (2, None, 1, 1, 1, 1), (3, "halved", 2, 1, 1, 0), (4, "new", 0, 1, 0, 1)]
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    for buckets in (1, 3, 4096):
        assert _rows(row_differences(a, b, ["day", "id"], buckets)) == sorted(want, key=str)
    assert _rows(row_differences(a, a, ["day", "id"])) == [] == _rows(row_differences(a.limit(0), b.limit(0), ["id"]))


def test_a_loaded_fact_equals_landing(spark, small):
    assert jobs.fully_loaded_warehouse(spark, small).fact_differences().count() == 0


def test_changed_fields_name_old_and_new_texts(spark):
    rows = [("1", "d1", "a", None), ("1", "d1", "b", None), ("1", "d3", "b", None), ("1", "d3", "a", "x"), ("1", "d4", None, "x"), ("2", "d1", "a", "x"), ("2", "d2", "a", "x"), (None, "d1", "a", "x"), (None, "d2", "b", "x")]
    found = field_changes(spark.createDataFrame(rows, "id string, day string, u string, v string"), "id", ["u", "v"], "day")
    assert _rows(found) == [("1", "d3", "d1", "v", [], ["x"]), ("1", "d4", "d3", "u", ["a", "b"], [])]


def test_forecasts_err_less_than_last_weeks_counts(spark, medium):
    current = tables.current_incidents(spark, medium, ["incident_number", "battalion", "incident_date"])
    found = {(r.battalion, r.forecast_date): r for r in demand_forecast(current).collect()}
    usable = current.select("battalion", "incident_date", "incident_number").dropna().distinct().drop("incident_number").collect()
    counts, latest = Counter(map(tuple, usable)), max(r.incident_date for r in usable)
    days = [latest + dt.timedelta(d) for d in range(-27, 8)]
    assert set(found) == {(r.battalion, d) for r in usable for d in days}
    past = {k: r for k, r in found.items() if k[1] <= latest}
    assert all(r.incidents == counts[k] for k, r in past.items()) and all(r.incidents is None for k, r in found.items() if k not in past)
    last_week = sum(abs(counts[b, d] - counts[b, d - dt.timedelta(7)]) for b, d in past)
    assert sum(abs(r.forecast - r.incidents) for r in past.values()) <= last_week


def test_a_forecast_is_the_median_of_known_days(spark):
    day = dt.date(2024, 6, 30)
    # Three incidents a day, but for one odd day and the week before the last known day.
    rows = [(f"{d}-{i}", "B1", day - dt.timedelta(d)) for d in range(100) for i in range(50 if d == 20 else 9 if d < 7 else 3)]
    found = {r.forecast_date: r.forecast for r in demand_forecast(spark.createDataFrame([*rows, ("x", "B2", day)], "incident_number string, battalion string, incident_date date")).where("battalion = 'B1'").collect()}
    assert len(found) == 35 and set(found.values()) == {3.0}
