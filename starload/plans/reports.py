"""Reports over current incident rows (business column names).

Each report is one aggregation that Spark combines map-side before its single
shuffle. Groups keep the exact text of their key; NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the approximate percentile sketch:
# the default accuracy of 10000 gives a rank error of about n / 10000.
PERCENTILE_ACCURACY = 10000


def _seconds_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def _responses(current: DataFrame) -> DataFrame:
    valid = (
        F.col("alarm_dttm").isNotNull()
        & F.col("arrival_dttm").isNotNull()
        & (F.col("arrival_dttm") >= F.col("alarm_dttm"))
    )
    return current.where(valid).select(
        "battalion", _seconds_between("alarm_dttm", "arrival_dttm").alias("response")
    )


def daily_incident_counts(current: DataFrame) -> DataFrame:
    """Distinct incidents and exposures per incident date."""
    return current.groupBy("incident_date").agg(
        F.count_distinct("incident_number").alias("incidents"),
        F.count(F.lit(1)).alias("exposures"),
    )


def response_time_by_battalion(current: DataFrame) -> DataFrame:
    """Seconds from alarm to first arrival per battalion: count, mean, fastest, slowest."""
    return _responses(current).groupBy("battalion").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("response").cast("double").alias("avg_seconds"),
        F.min("response").cast("long").alias("min_seconds"),
        F.max("response").cast("long").alias("max_seconds"),
    )


def response_time_quantiles(current: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile response per battalion.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across partitions, so a large group never sorts in one task.
    """
    q = F.percentile_approx("response", [0.5, 0.9], accuracy)
    return (
        _responses(current)
        .groupBy("battalion")
        .agg(F.count(F.lit(1)).alias("responses"), q.alias("_q"))
        .select(
            "battalion",
            "responses",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p90_seconds"),
        )
    )


def neighborhood_losses(current: DataFrame) -> DataFrame:
    """Property and contents loss per neighbourhood, summed as double."""
    prop = F.col("estimated_property_loss")
    cont = F.col("estimated_contents_loss")
    return current.groupBy("neighborhood_district").agg(
        F.count(F.when(prop.isNotNull() | cont.isNotNull(), 1)).alias("rows_with_loss"),
        F.sum(prop.cast("double")).alias("property_loss"),
        F.sum(cont.cast("double")).alias("contents_loss"),
    )


def supervisor_district_counts(current: DataFrame) -> DataFrame:
    """Exposures per supervisor district and the district's position as text.

    Districts are codes kept as text, so '10' sorts before '2'. The ranking
    window runs over the grouped result, one row per district.
    """
    counts = current.groupBy("supervisor_district").agg(F.count(F.lit(1)).alias("exposures"))
    order = Window.orderBy(F.col("supervisor_district").asc_nulls_last())
    return counts.select(
        "supervisor_district",
        "exposures",
        F.when(
            F.col("supervisor_district").isNotNull(), F.row_number().over(order)
        ).cast("int").alias("sort_position"),
    )


def situation_durations(current: DataFrame) -> DataFrame:
    """Minutes from alarm to close per primary situation: count, mean, longest."""
    valid = (
        F.col("alarm_dttm").isNotNull()
        & F.col("close_dttm").isNotNull()
        & (F.col("close_dttm") >= F.col("alarm_dttm"))
    )
    minutes = _seconds_between("alarm_dttm", "close_dttm") / F.lit(60.0)
    return (
        current.where(valid)
        .select("primary_situation", minutes.alias("minutes"))
        .groupBy("primary_situation")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def alarm_hour_profile(current: DataFrame) -> DataFrame:
    """Exposures per weekday (1 = Monday) and hour of the alarm's wall-clock time."""
    ts = F.col("alarm_dttm")
    return (
        current.where(ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).cast("int").alias("weekday"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("exposures"))
    )


def casualties_by_neighborhood(current: DataFrame) -> DataFrame:
    """Firefighter and civilian deaths and injuries per neighbourhood."""
    cols = ["fire_fatalities", "fire_injuries", "civilian_fatalities", "civilian_injuries"]
    return current.groupBy("neighborhood_district").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def top_addresses(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most distinct incidents, ties by address text.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition move.
    """
    counts = (
        current.where(F.col("address").isNotNull() & F.col("incident_number").isNotNull())
        .groupBy("address")
        .agg(F.count_distinct("incident_number").alias("incidents"))
    )
    top = counts.orderBy(F.col("incidents").desc(), F.col("address").asc()).limit(k)
    order = Window.orderBy(F.col("incidents").desc(), F.col("address").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "address", "incidents"
    )


def monthly_battalion_rollup(current: DataFrame) -> DataFrame:
    """Exposures per month and battalion, per month, and in total (a rollup)."""
    g = (
        current.where(F.col("incident_date").isNotNull())
        .withColumn("month", F.date_format("incident_date", "yyyy-MM"))
        .rollup("month", "battalion")
        .agg(F.count(F.lit(1)).alias("exposures"), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "month").otherwise("all")
    )
    return g.select(level.alias("level"), "month", "battalion", "exposures")


def battalion_district_cube(current: DataFrame) -> DataFrame:
    """Exposures over every combination of battalion and supervisor district (a cube)."""
    return current.cube("battalion", "supervisor_district").agg(
        F.grouping("battalion").cast("boolean").alias("all_battalions"),
        F.grouping("supervisor_district").cast("boolean").alias("all_districts"),
        F.count(F.lit(1)).alias("exposures"),
    ).select("battalion", "supervisor_district", "all_battalions", "all_districts", "exposures")


def point_grid_density(current: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Exposures per square cell of 1/``cells_per_degree`` degree."""
    p = F.col("point_location")
    return (
        current.where(p.isNotNull())
        .groupBy(
            F.floor(p["x"] * cells_per_degree).cast("long").alias("cell_x"),
            F.floor(p["y"] * cells_per_degree).cast("long").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("exposures"))
    )


def fire_detector_summary(current: DataFrame) -> DataFrame:
    """Rows and civilian injuries per detector presence and operation."""
    return (
        current.where(F.col("detectors_present").isNotNull())
        .groupBy("detectors_present", "detector_operation")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("civilian_injuries"), F.lit(0)).cast("long").alias("civilian_injuries"),
        )
    )


def station_area_workload(current: DataFrame) -> DataFrame:
    """Exposures and unit-hours (units sent times hours from alarm to close) per station area."""
    valid = (
        F.col("alarm_dttm").isNotNull()
        & F.col("close_dttm").isNotNull()
        & (F.col("close_dttm") >= F.col("alarm_dttm"))
    )
    # Added as doubles, so that large counts cannot overflow.
    units = sum((F.coalesce(F.col(f"{kind}_units").cast("double"), F.lit(0.0)) for kind in ("suppression", "ems", "other")), F.lit(0.0))
    hours = _seconds_between("alarm_dttm", "close_dttm") / F.lit(3600.0)
    return current.groupBy("station_area").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.coalesce(F.sum(F.when(valid, units * hours)), F.lit(0.0)).alias("unit_hours"),
    )
