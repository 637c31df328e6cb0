"""Successive loads of a small made-up extract: reruns, empty days, rollback, keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.plans.warehouse import Warehouse
from starload.sources.dictionary import read_dictionary
from starload.sources.extract import bind_by_position

FIELDS = [
    ("ID", "Text"),
    ("Incident Date", "Date"),
    ("Battalion", "Text"),
    ("Supervisor District", "Text"),
    ("neighborhood_district", "Text"),
    ("Estimated Property Loss", "Numeric"),
    ("point", "Coordinates"),
    ("data_as_of", "Date & Time"),
]
RAW = "extract_date string, id string, incident_date string, battalion string, supervisor_district string, neighborhood_district string, estimated_property_loss string, point string, data_as_of string"

# Made-up extract lines: two days, a repeated line and odd values.
DAY1 = [
    ("20240101", "1", "2024/01/01", "B04", "10", "North", "100", "POINT (-122.4 37.7)", "2024/01/01 01:00:00 AM"),
    ("20240101", "2", "2024/01/01", "B02", "2", None, "1,200", "POINT EMPTY", None),
    ("20240101", "2", "2024/01/01", "B02", "2", None, "1,200", "POINT EMPTY", None),
    ("20240101", "3", "2024/02/30", "B04", None, "North", None, None, "2024/01/01 13:00:00 PM"),
    ("20240101", "4", "2024/01/02", None, "2", "Süd", "5", "point(1 2)", "2024/01/02 12:00:00 PM"),
]
DAY2 = [
    ("20240102", "5", "2024/01/02", "B04", "10", "North", None, "POINT Z (1 2 3)", None),
    ("20240102", "6", "2024/01/03", "B01", "3", "East", None, None, None),
]


@pytest.fixture()
def setting(spark):
    d = read_dictionary(spark.createDataFrame(FIELDS, "field_name string, data_type string"))
    raw = spark.createDataFrame(DAY1 + DAY2, RAW)
    wh = Warehouse.isolated(spark, d).setup()
    return wh, bind_by_position(raw, d)


def _members(spark, wh, name):
    spec = next(x for x in wh.dimensions if x.name == name)
    return {r[1]: r[0] for r in spark.table(wh.dim(spec)).collect()}


def _sizes(wh):
    return {r.table_name: r.rows for r in wh.table_sizes().collect()}


def test_successive_days(spark, setting):
    wh, extract = setting
    wh.daily_load(extract, "20240101")
    assert set(_members(spark, wh, "battalion")) == {"B02", "B04"}
    assert _sizes(wh)["business.fact_fire_incidents"] == 5
    day1_keys = {name: _members(spark, wh, name) for name in ["incident_date", "battalion", "supervisor_district", "neighborhood_district"]}
    wh.daily_load(extract, "20240102")
    after = _members(spark, wh, "battalion")
    assert set(after) == {"B01", "B02", "B04"}
    for name, keys in day1_keys.items():
        now = _members(spark, wh, name)
        assert all(now[m] == k for m, k in keys.items())
    sizes = _sizes(wh)
    keys = sorted(r._table_id for r in spark.table(wh.fact).collect())
    wh.daily_load(extract, "20240102")
    wh.daily_load(extract, "20240103")
    assert _sizes(wh) == sizes
    assert sorted(r._table_id for r in spark.table(wh.fact).collect()) == keys
    assert sizes["business.fact_fire_incidents"] == 7 and sizes["landing.fire_incidents"] == 7
    facts = spark.table(wh.fact).groupBy("batch_date").agg(F.min("_table_id").alias("lo"), F.max("_table_id").alias("hi"), F.count_distinct("_table_id").alias("n"), F.count(F.lit(1)).alias("rows")).orderBy("batch_date").collect()
    assert [r.n for r in facts] == [r.rows for r in facts] == [5, 2]
    assert facts[1].lo > facts[0].hi


def test_star_view_gives_back_landing(spark, setting):
    wh, extract = setting
    for day in ["20240101", "20240102"]:
        wh.daily_load(extract, day)
    cols = ["id", "incident_date", "battalion", "supervisor_district", "neighborhood_district", "batch_date"]
    view = sorted(tuple(r) for r in wh.star_view().select(*cols).collect())
    landing = spark.table(wh.landing).select("ID", "`Incident Date`", "Battalion", "`Supervisor District`", "neighborhood_district", "batch_date")
    assert view == sorted(tuple(r) for r in landing.collect())
    row = wh.star_view().where("id = '3'").first()
    assert row.incident_date is None and row.battalion == "B04"


def test_rollback_keeps_members_and_reload_restores(spark, setting):
    wh, extract = setting
    for day in ["20240101", "20240102"]:
        wh.daily_load(extract, day)
    members = _members(spark, wh, "battalion")
    kept_keys = sorted(r._table_id for r in spark.table(wh.fact).where("batch_date = DATE'2024-01-01'").collect())
    wh.rollback(dt.date(2024, 1, 2))
    assert _members(spark, wh, "battalion") == members
    assert [r.batch_date for r in wh.batch_counts().collect()] == [dt.date(2024, 1, 1)]
    assert sorted(r._table_id for r in spark.table(wh.fact).collect()) == kept_keys
    wh.daily_load(extract, "20240102")
    assert {r.batch_date: (r.landing_rows, r.fact_rows) for r in wh.batch_counts().collect()} == {
        dt.date(2024, 1, 1): (5, 5),
        dt.date(2024, 1, 2): (2, 2),
    }


def test_rebuild_from_landing(spark, setting):
    wh, extract = setting
    for day in ["20240101", "20240102"]:
        wh.daily_load(extract, day)
    before = _sizes(wh)
    wh.rebuild_business()
    assert _sizes(wh) == before


def test_malformed_point_fails_the_load(spark):
    d = read_dictionary(spark.createDataFrame(FIELDS, "field_name string, data_type string"))
    # A made-up line whose point is not WKT.
    bad = [("20240101", "9", "2024/01/01", "B01", "1", "X", None, "LINESTRING (0 0, 1 1)", None)]
    wh = Warehouse.isolated(spark, d).setup()
    extract = bind_by_position(spark.createDataFrame(bad, RAW), d)
    with pytest.raises(Exception, match="not a WKT point"):
        wh.daily_load(extract, "20240101")
    wh.daily_load(extract, "20240101", lenient_points=True)
    assert spark.table(wh.landing).first().point is None


def test_schemas(spark, setting):
    wh, _ = setting
    fact = [f.name for f in wh.fact_schema().fields]
    assert fact == ["_table_id", "id", "incident_date_id", "battalion_id", "supervisor_district_id", "neighborhood_district_id", "estimated_property_loss", "point_location", "data_as_of", "batch_date"]
    assert [f.name for f in wh.landing_schema().fields][-1] == "batch_date"
    assert wh.landing_schema()["point"].dataType.simpleString() == "struct<x:double,y:double>"


def test_current_table_merges_one_by_one_like_all_at_once(spark, setting):
    from starload.model import ID_FIELD, VERSION_FIELD
    from starload.operators.current import latest_per_key
    from starload.operators.typing import type_fields
    from starload.sources.extract import batch_date_of

    wh, extract = setting
    typed = type_fields(extract, wh.dictionary).withColumn("batch_date", batch_date_of(F.col("extract_date")))
    for day in ["20240102", "20240101", "20240102"]:
        wh.merge_current(typed.where(F.col("extract_date") == day).drop("extract_date"))
    at_once = latest_per_key(typed.drop("extract_date"), ID_FIELD, VERSION_FIELD, "batch_date")
    assert sorted(map(tuple, spark.table(wh.current).collect())) == sorted(map(tuple, at_once.collect()))
    assert spark.table(wh.current).count() == 6
