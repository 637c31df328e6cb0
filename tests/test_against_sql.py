"""Every job with expected SQL returns the same rows as the SQL, on real tables."""

import pytest

from starload import jobs
from starload.sql import expected_sql
from tests.sql_compare import assert_same, duck

JOBS = {
    "check_unique": jobs.check_unique_ids,
    "check_not_null": jobs.check_not_null_keys,
    "parse_date": jobs.parse_date_report,
    "parse_timestamp": jobs.parse_timestamp_report,
    "parse_integers": jobs.parse_integer_report,
    "parse_numeric": jobs.parse_numeric_report,
    "parse_wkt_point": jobs.parse_wkt_point_report,
    "format_point": jobs.format_point_report,
    "point_from_literal": jobs.point_from_literal_report,
}
# Jobs that replay dozens of sequential loads; their laws are tested on small
# made-up extracts in test_warehouse instead.
LONG = {"incremental_load", "resume_after_stop", "rollback_batch", "streaming_extract_ingest",
        "streaming_incident_counts", "streaming_member_first_seen", "streaming_alarm_bursts"}
# Reports over current rows: the odd copy holds exposure IDs whose newest
# records tie with different contents, where the kept row is open.
CURRENT = {n for n, s in expected_sql().items() if "current_incidents" in s} | {"loss_development"}
WAREHOUSE = {"daily_load", "star_rebuild"}

NAMES = sorted(set(expected_sql()) - LONG)


def _job(name):
    return JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_medium_tables(spark, medium, name):
    folder = medium
    if name in WAREHOUSE:
        pytest.skip("checked on the small tables")
    assert_same(_job(name)(spark, folder), duck(folder), expected_sql()[name])


@pytest.mark.parametrize("name", sorted(set(NAMES) - CURRENT - WAREHOUSE))
def test_odd_tables(spark, odd, name):
    assert_same(_job(name)(spark, odd), duck(odd), expected_sql()[name])
