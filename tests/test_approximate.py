"""Approximate jobs stay within their stated error of a brute-force answer."""

import math

from starload import jobs
from tests.sql_compare import duck


def test_daily_distinct_incidents_within_three_percent(spark, medium):
    got = {r.incident_date: (r.rows, r.incidents) for r in jobs.approx_daily_distinct_incidents(spark, medium).collect()}
    con = duck(medium)
    exact = con.execute(
        """SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                       THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS d,
                  COUNT(*), COUNT(DISTINCT incident_number)
           FROM incident_extract GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for d, rows, n in exact:
        assert got[d][0] == rows
        assert (got[d][1] == 0) if n == 0 else abs(got[d][1] - n) <= 0.03 * n


def test_distinct_addresses_within_five_percent(spark, odd):
    got = {r.battalion: (r.rows, r.addresses) for r in jobs.distinct_addresses_approx(spark, odd).collect()}
    exact = duck(odd).execute("SELECT battalion, COUNT(*), COUNT(DISTINCT address) FROM incident_extract GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for b, rows, n in exact:
        assert got[b][0] == rows
        assert (got[b][1] == 0) if n == 0 else abs(got[b][1] - n) <= 0.05 * n


def test_response_quantiles_rank_error(spark, medium):
    got = {r.battalion: r for r in jobs.response_time_quantiles(spark, medium).collect()}
    from starload.sql import read_sql

    base = read_sql("response_time_by_battalion").split("SELECT battalion, COUNT(*)")[0]
    values = duck(medium).execute(
        base + """SELECT battalion, list(date_diff('second', alarm_dttm, arrival_dttm) ORDER BY 1)
                  FROM current_incidents
                  WHERE alarm_dttm IS NOT NULL AND arrival_dttm IS NOT NULL AND arrival_dttm >= alarm_dttm
                  GROUP BY battalion"""
    ).fetchall()
    assert len(got) == len(values)
    for battalion, sorted_values in values:
        sorted_values = sorted(sorted_values)
        n = len(sorted_values)
        row = got[battalion]
        assert row.responses == n
        for q, v in [(0.5, row.p50_seconds), (0.9, row.p90_seconds)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
