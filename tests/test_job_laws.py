"""Laws of the jobs whose surrogate key values are open, checked on real tables."""

import collections

from pyspark.sql import functions as F

from starload import jobs, tables
from tests.sql_compare import duck

DAY = "20241101"
PARSED_DATE = """CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                      THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END"""


def test_dimension_keys_keep_prior_keys(spark, small):
    rows = jobs.dimension_keys(spark, small).collect()
    con = duck(small)
    prior = dict(con.execute("SELECT DISTINCT member, table_id FROM prior_members WHERE dimension = 'neighborhood_district'").fetchall())
    seen = {m for (m,) in con.execute("SELECT DISTINCT neighborhood_district FROM incident_extract WHERE neighborhood_district IS NOT NULL").fetchall()}
    got = {r.member: (r.table_id, r.is_new) for r in rows}
    assert len(got) == len(rows)
    assert {m: k for m, (k, new) in got.items() if not new} == prior
    fresh = {m: k for m, (k, new) in got.items() if new}
    assert set(fresh) == seen - set(prior)
    assert len(set(fresh.values())) == len(fresh) and min(fresh.values()) > max(prior.values())


def test_dimension_load_adds_only_new_members(spark, small):
    got = {r.member: r.table_id for r in jobs.dimension_load(spark, small).collect()}
    con = duck(small)
    prior = dict(con.execute("SELECT DISTINCT member, table_id FROM prior_members WHERE dimension = 'battalion'").fetchall())
    day = {m for (m,) in con.execute(f"SELECT DISTINCT battalion FROM incident_extract WHERE extract_date = '{DAY}' AND battalion IS NOT NULL").fetchall()}
    assert set(got) == set(prior) | day
    assert all(got[m] == k for m, k in prior.items())
    assert len(set(got.values())) == len(got)
    assert min(k for m, k in got.items() if m not in prior) > max(prior.values())


def test_dimension_lookup_keeps_every_row(spark, small):
    rows = jobs.dimension_lookup(spark, small).collect()
    con = duck(small)
    want = dict(con.execute(f"SELECT battalion, COUNT(*) FROM incident_extract WHERE extract_date = '{DAY}' GROUP BY 1").fetchall())
    assert {r.battalion: r.rows for r in rows} == want
    ids = [r.battalion_id for r in rows if r.battalion is not None]
    assert None not in ids and len(set(ids)) == len(ids)
    assert [r.battalion_id for r in rows if r.battalion is None] in ([], [None])


def test_star_view_gives_back_the_day(spark, small):
    view = jobs.star_view(spark, small).collect()
    assert len({r._table_id for r in view}) == len(view)
    got = collections.Counter((r.id, r.incident_date, r.battalion, r.supervisor_district, r.neighborhood_district) for r in view)
    want = collections.Counter(duck(small).execute(
        f"SELECT id, {PARSED_DATE}, battalion, supervisor_district, neighborhood_district FROM incident_extract WHERE extract_date = '{DAY}'"
    ).fetchall())
    assert got == want


def test_fact_load_and_conform_agree(spark, small):
    fact = jobs.fact_load(spark, small)
    conformed = jobs.conform_to_table(spark, small)
    assert fact.columns == conformed.columns == [
        "_table_id", "id", "incident_date_id", "battalion_id", "supervisor_district_id", "neighborhood_district_id", "batch_date",
    ]
    a = sorted((r.id, r._table_id) for r in fact.collect())
    b = sorted((r.id, r._table_id) for r in conformed.collect())
    assert a == b and len({k for _, k in a}) == len(a)


def test_battalion_summary_totals(spark, small):
    rows = jobs.battalion_summary(spark, small).collect()
    con = duck(small)
    n, units = con.execute(
        f"""SELECT COUNT(*), SUM(CASE WHEN regexp_full_match(suppression_units, '-?[0-9]+') THEN TRY_CAST(suppression_units AS INTEGER) END)
            FROM incident_extract WHERE extract_date = '{DAY}'"""
    ).fetchone()
    assert sum(r.incident_rows for r in rows) == n
    assert sum(r.suppression_units or 0 for r in rows) == units
    per = dict(con.execute(f"SELECT battalion, COUNT(*) FROM incident_extract WHERE extract_date = '{DAY}' GROUP BY 1").fetchall())
    assert {r.battalion: r.incident_rows for r in rows} == per


def test_only_days_to_load_are_typed_and_stored(spark, small):
    d = tables.load_dictionary(spark, small)
    days = jobs._extract_dates(spark, small)[:2]
    stored = jobs._typed_extract(spark, small, d, days)
    raw = tables.raw_extract(spark, small)
    assert stored.count() == raw.where(F.col("extract_date").isin(days)).count() < raw.count()
