"""Bursts of alarms on made-up rows, and from a stream that stops between deliveries."""

import datetime as dt
import os
import random

from starload.plans.bursts import alarm_bursts
from starload.streaming.alarms import start_alarm_log
from starload.streaming.ingest import read_extract_stream

SCHEMA = "neighborhood_district string, incident_number string, alarm_dttm timestamp_ntz"
START = dt.datetime(2024, 1, 1, 20)


def _expected(rows):
    """Bursts found by walking through each neighbourhood's alarms."""
    found = []
    for place in {r[0] for r in rows} - {None}:
        series = []
        for at, number in sorted({(a, n) for p, n, a in rows if p == place and n and a}):
            if series and at - series[-1][0] <= dt.timedelta(minutes=30):
                series.append((at, number))
            else:
                found.append((place, series))
                series = [(at, number)]
        found.append((place, series))
    return sorted((p, s[0][0], s[-1][0], len({n for _, n in s})) for p, s in found if len({n for _, n in s}) > 1)


def _found(df):
    return sorted((r.neighborhood_district, r.burst_start, r.burst_end, r.incidents) for r in df.collect())


def test_bursts_equal_a_walk_through_the_alarms(spark):
    pick = random.Random(5)
    rows = [(pick.choice("ab"), str(pick.randrange(200)), START + dt.timedelta(minutes=pick.randrange(9000))) for _ in range(400)]
    # A series over three days, an exact gap of 30 minutes, one alarm too late, and unusable rows.
    rows += [("c", str(i // 2), START + dt.timedelta(minutes=30 * i)) for i in range(110)]
    rows += [("d", "1", START), ("d", "2", START + dt.timedelta(minutes=30, seconds=1)), ("e", "1", START), ("e", "1", START), ("e", "1", START + dt.timedelta(minutes=5))]
    rows += [(None, "1", START), (None, "2", START), ("d", None, START), ("d", "3", None)]
    assert _found(alarm_bursts(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)
    assert _found(alarm_bursts(spark.createDataFrame([], SCHEMA))) == []


def test_a_late_row_joins_two_bursts_after_a_restart(spark, tmp_path):
    source, table, checkpoint = (os.path.join(tmp_path, n) for n in ("source", "table", "checkpoint"))
    schema = spark.createDataFrame([], "neighborhood_district string, incident_number string, alarm_dttm string").schema
    # Made-up lines; the second delivery repeats one and brings a late one.
    deliveries = [
        [("a", "1", "2024/01/01 11:00:00 PM"), ("a", "2", "2024/01/01 11:20:00 PM"), ("a", "3", "2024/01/02 12:10:00 AM"), ("a", "4", "2024/01/02 12:15:00 AM"), ("a", "5", "bad")],
        [("a", "2", "2024/01/01 11:20:00 PM"), ("a", "6", "2024/01/01 11:45:00 PM")],
    ]
    sizes = []
    for lines in deliveries:
        spark.createDataFrame(lines, schema).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            start_alarm_log(read_extract_stream(spark, source, schema), table, checkpoint).awaitTermination()
        sizes.append((spark.read.parquet(table).count(), len(_found(alarm_bursts(spark.read.parquet(table))))))
    assert sizes == [(4, 2), (6, 1)]
    assert _found(alarm_bursts(spark.read.parquet(table))) == [("a", dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 0, 15), 5)]
