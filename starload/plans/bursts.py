"""Bursts of alarms: series of incidents in one neighbourhood that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alarm_bursts(alarms: DataFrame, minutes: int = 30) -> DataFrame:
    """Series of alarms with gaps of at most ``minutes`` that hold two or more incidents.

    ``alarms`` has ``neighborhood_district``, ``incident_number`` and
    ``alarm_dttm``; rows with a NULL in any are left out, and repeated ones
    count once. Alarms are put in order by neighbourhood and day. Where a
    series goes on over midnight its start is carried from day to day, so a
    busy neighbourhood is spread over tasks.
    """
    place, gap = "neighborhood_district", F.make_dt_interval(mins=F.lit(minutes))
    known = alarms.select(place, "incident_number", "alarm_dttm").dropna().distinct().withColumn("day", F.col("alarm_dttm").cast("date"))
    in_day = Window.partitionBy(place, "day").orderBy("alarm_dttm")
    starts = known.withColumn("before", F.lag("alarm_dttm").over(in_day))
    starts = starts.withColumn("start", F.when(F.col("alarm_dttm") > F.col("before") + gap, F.col("alarm_dttm")))

    by_day = Window.partitionBy(place).orderBy("day")
    days = starts.groupBy(place, "day").agg(F.min("alarm_dttm").alias("first"), F.max("alarm_dttm").alias("last"), F.max("start").alias("inner"))
    before = F.lag("last").over(by_day)
    days = days.withColumn("opens", F.when(before.isNull() | (F.col("first") > before + gap), F.col("first")))
    carried = F.max(F.coalesce("inner", "opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(place, "day", F.coalesce("opens", carried).alias("entered"))

    running = starts.select(place, "day", "incident_number", "alarm_dttm", F.max("start").over(in_day).alias("start"))
    series = running.join(days, [place, "day"]).withColumn("burst_start", F.coalesce("start", "entered"))
    # One row per incident first, so that a long series is counted by many tasks.
    incidents = series.groupBy(place, "burst_start", "incident_number").agg(F.max("alarm_dttm").alias("last"))
    return incidents.groupBy(place, "burst_start").agg(F.max("last").alias("burst_end"), F.count(F.lit(1)).alias("incidents")).where("incidents > 1")
