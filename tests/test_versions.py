"""Versioned tables: processes of their own, stops during a write, merged members, and versions of records."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from starload.plans.history import exposure_versions, loss_by_extract
from starload.plans.staffing import concurrent_incidents
from starload.plans.warehouse import Warehouse
from starload.sources.dictionary import read_dictionary
from starload.sources.extract import bind_by_position

FIELDS = [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"), ("Supervisor District", "Text"), ("neighborhood_district", "Text")]
RAW = "extract_date string, id string, incident_date string, battalion string, supervisor_district string, neighborhood_district string"
# Made-up lines with variants of one battalion.
LINES = [
    ("20240101", "1", "2024/01/01", "B04", "1", "North"), ("20240101", "2", "2024/01/01", "b04 ", "1", "North"), ("20240101", "3", "2024/01/01", "b04 ", None, None),
    ("20240102", "4", "2024/01/02", " B04", "2", "North"), ("20240103", "5", "2024/01/03", "B0 4", "2", "South"), ("20240103", "6", "2024/01/03", None, "2", "South"),
]


@pytest.fixture()
def loaded(spark):
    d = read_dictionary(spark.createDataFrame(FIELDS, "field_name string, data_type string"))
    wh = Warehouse.isolated(spark, d).setup()
    extract = bind_by_position(spark.createDataFrame(LINES, RAW), d)
    for day in ("20240101", "20240102", "20240103"):
        wh.daily_load(extract, day)
    return wh, extract


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merged_members_share_one_key(spark, loaded):
    wh, _ = loaded
    spec = wh.dimensions[1]
    facts, landing = _rows(spark.table(wh.fact).drop("battalion_id")), _rows(spark.table(wh.landing))
    keys = {r.battalion: r._table_id for r in wh.members(spec).collect()}
    report = wh.merge_members(spec)
    assert _rows(report) == sorted([("B04", "b04 ", 1), ("b04 ", "b04 ", 2), (" B04", "b04 ", 1), ("B0 4", "B0 4", 1)], key=str)
    assert {r.battalion: r._table_id for r in spark.table(wh.dim(spec)).collect()} == {m: keys[m] for m in ("b04 ", "B0 4")}
    assert _rows(spark.table(wh.fact).drop("battalion_id")) == facts and _rows(spark.table(wh.landing)) == landing
    assert [r.battalion for r in wh.star_view().orderBy("id").collect()] == ["b04 "] * 4 + ["B0 4", None]
    before = wh.snapshots.read()
    assert all(r.member == r.kept_member for r in wh.merge_members(spec).collect()) and wh.snapshots.read() == before
    with pytest.raises(ValueError):
        wh.merge_members(wh.dimensions[0])


def test_a_write_that_stops_changes_nothing(spark, loaded):
    wh, extract = loaded
    before = {name: _rows(spark.table(name)) for name in (wh.landing, wh.fact, wh.current)}
    broken = extract.withColumn("Battalion", F.when(F.col("ID") == "6", F.raise_error(F.lit("stopped"))).otherwise(F.col("Battalion")))
    typed = broken.withColumn("batch_date", F.lit(dt.date(2024, 1, 3))).drop("extract_date")
    keyed = wh.fact_rows(typed.withColumn("Incident Date", F.lit(dt.date(2024, 1, 3))))
    for step in (lambda: wh.land(typed, dt.date(2024, 1, 3)), lambda: wh.land_all(typed), lambda: wh.replace_batch("business", "fact_fire_incidents", keyed, dt.date(2024, 1, 3))):
        with pytest.raises(Exception, match="stopped"):
            step()
    assert {name: _rows(spark.table(name)) for name in before} == before
    # A folder that nobody registered and a half-written snapshot are no part of any table.
    again = Warehouse(spark, wh.dictionary, location=wh.location, databases=wh.databases).attach()
    assert {name: _rows(spark.table(name)) for name in before} == before and again.snapshots.read() == wh.snapshots.read()


def test_unknown_members_are_refused(spark, loaded):
    wh, extract = loaded
    rows = extract.withColumn("Battalion", F.lit("B99")).withColumn("batch_date", F.lit(dt.date(2024, 1, 1))).withColumn("Incident Date", F.lit(dt.date(2024, 1, 1)))
    with pytest.raises(Exception, match="dim_battalions lacks the member B99"):
        wh.fact_rows(rows).collect()


def test_steps_in_processes_of_their_own(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    (tmp_path / "dictionary.csv").write_text("Field Name,Data Type,Definition,Notes\n" + "".join(f"{n},{t},,\n" for n, t in FIELDS))
    for day in ("20240101", "20240102"):
        lines = [",".join(x or "" for x in r[1:]) for r in LINES if r[0] == day]
        (files / f"Fire_Incidents_{day}.csv").write_text("\n".join([",".join(n for n, _ in FIELDS), *lines]) + "\n")
    location = str(tmp_path / "warehouse")
    common = ["--dictionary", str(tmp_path / "dictionary.csv"), "--location", location, "--landing-db", "own_landing", "--business-db", "own_business"]
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}

    def run(*args):
        repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        subprocess.run([sys.executable, "-m", "starload", *args, *common], check=True, cwd=repo, env=env, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL, timeout=600)
        d = read_dictionary(spark.createDataFrame(FIELDS, "field_name string, data_type string"))
        wh = Warehouse(spark, d, location=location, databases={"landing": "own_landing", "business": "own_business"}).attach()
        return {str(r.batch_date): (r.landing_rows, r.fact_rows) for r in wh.batch_counts().collect()}

    for day in ("20240101", "20240102"):
        counts = run("load", "--files", str(files), "--date", day)
    assert counts == {"2024-01-01": (3, 3), "2024-01-02": (1, 1)}
    assert run("rollback", "--date", "20240101") == {"2024-01-02": (1, 1)}
    assert run("rebuild") == {"2024-01-02": (1, 1)}
    assert run("setup") == {}


# Made-up versions: a resend, an older record, a missing version, and a change of month.
T = [None, *(dt.datetime(2024, 1, n) for n in range(1, 9))]
VERSIONS = [
    ("a", T[2], 1, "2024-01-05", 10.0), ("a", T[2], 1, "2024-01-05", 10.0), ("a", T[1], 2, "2024-01-05", 99.0), ("a", T[2], 3, "2024-01-05", 11.0), ("a", T[5], 5, "2024-02-01", None),
    ("b", None, 2, None, 5.0), ("b", None, 3, None, 6.0), ("b", T[3], 5, None, 7.0), (None, T[3], 1, "2024-01-05", 1.0), ("c", T[4], 3, "2024-01-09", None),
]


@pytest.fixture(scope="module")
def versions(spark):
    rows = [(i, v, dt.date(2024, 3, b), d and dt.date.fromisoformat(d), x, None) for i, v, b, d, x in VERSIONS]
    return spark.createDataFrame(rows, "ID string, data_as_of timestamp_ntz, batch_date date, `Incident Date` date, `Estimated Property Loss` float, `Estimated Contents Loss` float")


def _current(day):
    """The current row of each ID after a day's extract, row by row."""
    kept = {}
    for i, v, b, d, x in VERSIONS:
        if i and b <= day and (i not in kept or ((v is not None, v or T[1]), b) >= kept[i][0]):
            kept[i] = ((v is not None, v or T[1]), b), v, d, x
    return kept


def test_versions_answer_any_day_like_the_current_rows(versions):
    found = exposure_versions(versions).collect()
    assert len(found) == 5
    for day in range(1, 7):
        at = dt.date(2024, 3, day)
        valid = {r.ID: r.data_as_of for r in found if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)}
        assert valid == {i: v for i, (_, v, _, _) in _current(day).items()}


def test_whole_rows_are_shuffled_once_for_their_history(versions):
    plan = exposure_versions(versions)._jdf.queryExecution().executedPlan().toString()
    shuffles = plan.split("Exchange hashpartitioning(")[1:]
    # What follows a shuffle is the step whose rows it moves.
    assert len(shuffles) > 1 and sum("max_by" in s.split("\n")[1] for s in shuffles) == 1
    assert not any("_row" in s.split("\n")[1] for s in shuffles)


def test_losses_stand_as_each_extract_left_them(versions):
    want = []
    for day in (1, 2, 3, 5):
        months = {}
        for _, _, d, x in _current(day).values():
            months.setdefault(d and d[:7], []).append(x)
        want += [(dt.date(2024, 3, day), m, len(x), sum(v for v in x if v is not None) if any(v is not None for v in x) else None, None) for m, x in months.items()]
    assert _rows(loss_by_extract(versions)) == sorted(want, key=str)


def test_open_incidents_are_those_of_every_pair(spark):
    start = dt.datetime(2024, 1, 1, 20)
    rows = [(f"i{n}", ["B1", None][n % 2], start + dt.timedelta(minutes=17 * (n % 60)), start + dt.timedelta(minutes=17 * (n % 60) + [5, 90, 3000][n % 3])) for n in range(150)]
    rows += [("i0", "B1", start - dt.timedelta(days=2), start), ("x", "B1", start, start), ("y", "B1", start, None), (None, "B1", start, start + dt.timedelta(1))]
    merged = {}
    for i, b, a, c in rows:
        if i and c and c > a:
            x, y = merged.get((b, i), (a, c))
            merged[b, i] = min(x, a), max(y, c)
    days = {}
    for (b, _), (a, _) in merged.items():
        days.setdefault((b, a.date()), []).append((-sum(x <= a < y for (q, _), (x, y) in merged.items() if q == b), a))
    want = [(b, d, len(x), -min(x)[0], min(x)[1]) for (b, d), x in days.items()]
    found = concurrent_incidents(spark.createDataFrame(rows, "incident_number string, battalion string, alarm_dttm timestamp_ntz, close_dttm timestamp_ntz"))
    assert _rows(found) == sorted(want, key=str)
