"""Physical plans: pruned scans, pushed filters, broadcast lookups, no Python."""

import datetime as dt

from starload import jobs, tables
from starload.plans.warehouse import Warehouse
from starload.sources.extract import dated_batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_their_columns(spark, small):
    plan = _plan(jobs.response_time_by_battalion(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("suppression_units" not in line for line in scan)


def test_day_filter_reaches_the_scan(spark, small):
    d = tables.load_dictionary(spark, small)
    plan = _plan(dated_batch(tables.extract_fields(spark, small, d), "20241101"))
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date,20241101)]" in plan


def test_fact_build_shuffles_no_fact_rows(spark, small):
    d = tables.load_dictionary(spark, small)
    wh = Warehouse.isolated(spark, d).setup()
    wh.daily_load(tables.extract_fields(spark, small, d), "20241101")
    landed = wh.landing_rows(dt.date(2024, 11, 1))
    fact = wh.conform_fact(wh.fact_rows(landed))
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in plan and "BatchEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == len(wh.dimensions)
    # The only exchanges sit under broadcasts: one row per dimension member or partition.
    main = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in main


def test_all_jobs_stay_in_the_jvm(spark, small):
    for name in ["daily_incident_counts", "data_profile", "snapshot_changes", "parse_failure_report", "late_arrivals"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "EvalPython" not in plan, name
