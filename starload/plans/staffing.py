"""Incidents a battalion has open at once, and how many to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concurrent_incidents(current: DataFrame) -> DataFrame:
    """Per battalion and day: its alarms, and the most incidents open at the moment of any of them.

    A sweep over alarms and closings, cut by the hour. Incidents still open
    from earlier hours are carried over as one number, so a task sorts the
    events of single hours and never those of a whole battalion. ``current``
    has one row per exposure; rows of one battalion and incident number are
    one incident, open from its first alarm until just before its last close.
    """
    usable = current.where("incident_number is not null and close_dttm > alarm_dttm")
    incidents = usable.groupBy("battalion", "incident_number").agg(F.min("alarm_dttm").alias("alarm"), F.max("close_dttm").alias("close"))
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(int(change > 0)).alias("alarms"))
    events = incidents.select("battalion", F.explode(F.array(event("alarm", 1), event("close", -1))).alias("e")).select("battalion", "e.*")
    # All events of one moment count together: who closes then is no longer open, who calls then is.
    moments = events.groupBy("battalion", "at").agg(F.sum("change").alias("change"), F.sum("alarms").alias("alarms"))
    moments = moments.select("*", F.col("at").cast("date").alias("alarm_date"), F.hour("at").alias("hour"))

    hours = moments.groupBy("battalion", "alarm_date", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("battalion").orderBy("alarm_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(F.col("battalion").alias("_b"), F.col("alarm_date").alias("_d"), F.col("hour").alias("_h"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    same_hour = F.col("battalion").eqNullSafe(F.col("_b")) & (F.col("alarm_date") == F.col("_d")) & (F.col("hour") == F.col("_h"))
    within = Window.partitionBy("battalion", "alarm_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opened = moments.select("*", F.sum("change").over(within).alias("since")).join(carried, same_hour).where("alarms > 0")
    return (
        opened.groupBy("battalion", "alarm_date")
        .agg(F.sum("alarms").cast("long").alias("incidents"), F.min(F.struct((-(F.col("carried") + F.col("since"))).alias("open"), "at")).alias("peak"))
        .select("battalion", "alarm_date", "incidents", (-F.col("peak.open")).cast("long").alias("peak_open"), F.col("peak.at").alias("peak_at"))
    )


def demand_forecast(current: DataFrame, days_back: int = 28, days_ahead: int = 7, history: int = 56) -> DataFrame:
    """Expected incidents of each battalion per day for the coming week, and for past days to compare with.

    A day's forecast is the median of the battalion's daily counts over the
    ``history`` days that end ``days_ahead`` days before it. Of all constant
    forecasts the median has the least absolute error, and one odd day does
    not move it. Days without incidents count as 0, also those before the
    first record. Only counts per battalion and day are put in order.
    """
    known = current.where("incident_number is not null and battalion is not null and incident_date is not null")
    latest = known.select(F.max("incident_date")).scalar()
    counts = known.groupBy("battalion", F.col("incident_date").alias("forecast_date")).agg(F.count_distinct("incident_number").alias("incidents"))
    first = F.date_sub("latest", days_back + days_ahead + history - 2)
    days = F.explode(F.sequence(first, F.date_add("latest", days_ahead))).alias("forecast_date")
    calendar = counts.select("battalion").distinct().select("battalion", latest.alias("latest")).select("*", days)
    daily = calendar.join(counts, ["battalion", "forecast_date"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)))
    past = Window.partitionBy("battalion").orderBy("forecast_date").rowsBetween(-(days_ahead + history - 1), -days_ahead)
    # ``median`` takes no moving window, so the few counts are put in order here.
    counted = daily.select("*", F.sort_array(F.collect_list("incidents").over(past)).alias("past"))
    middle = lambda i: F.get("past", F.floor((F.size("past") - F.lit(i)) / 2).cast("int"))
    expected = counted.withColumn("forecast", (middle(0) + middle(1)) / 2)
    known_day = F.when(F.col("forecast_date") <= F.col("latest"), F.col("incidents"))
    return expected.where(F.col("forecast_date") > F.date_sub("latest", days_back)).select("battalion", "forecast_date", known_day.alias("incidents"), "forecast")
