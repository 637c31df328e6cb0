"""Runnable jobs: each takes a session and a folder of input tables, returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Reports run over
the current rows (one row per exposure ID, newest record winning); checks and
profiles run over every extract row as sent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, TimestampNTZType

from starload import tables
from starload.functions.names import normalize_name_col
from starload.functions.parse import parse_date, parse_float, parse_integer, parse_timestamp
from starload.functions.points import format_point, parse_point_literal, parse_wkt_point
from starload.model import ID_FIELD, VERSION_FIELD
from starload.operators.constraints import check_not_null, check_unique
from starload.operators.profile import (
    column_profile,
    repeated_lines,
    snapshot_classes,
    text_counts,
    version_summary,
)
from starload.operators.typing import failed_cells, typed_value
from starload.plans import reports
from starload.sources.dictionary import numbered, type_name_col
from starload.sources.extract import BATCH_DATE, EXTRACT_DATE, batch_date_of

# Size (log2 of buckets) of the HLL sketches behind the approximate distinct
# counts. A sketch counts small groups exactly (it keeps a list of hashed
# values until that list outgrows the buckets) and large ones with a relative
# standard error of about 1.04 / sqrt(2 ** lg_k): 0.4% at 16 and 0.8% at 14,
# well inside the promised 3% (incidents per day) and 5% (addresses).
DAILY_INCIDENTS_LG_K = 16
ADDRESSES_LG_K = 14


def _approx_distinct(col: str, lg_k: int) -> F.Column:
    """Distinct non-NULL values by a mergeable HLL sketch (partial per partition, merged once).

    The sketch skips empty strings, so each value goes in with a mark before it.
    """
    marked = F.concat(F.lit("="), F.col(col).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)), F.lit(0)).cast("long")


# Reports over current rows -------------------------------------------------


def current_incident_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every extract into a current table, all in one merge: one row per exposure ID.

    The newest ``data_as_of`` wins, then the later file; the table keeps all
    typed fields of the kept row. Reports read the same rows computed in one
    pass over all extracts (:func:`tables.current_incidents`).
    """
    wh, d = _warehouse(spark, folder)
    wh.merge_current(tables.typed_rows(spark, folder, d))
    return spark.table(wh.current).select(F.col(ID_FIELD), F.col(VERSION_FIELD), F.col(BATCH_DATE))


def daily_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_incident_counts(tables.current_incidents(spark, folder, ["incident_date", "incident_number"]))


def response_time_by_battalion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.response_time_by_battalion(tables.current_incidents(spark, folder, ["battalion", "alarm_dttm", "arrival_dttm"]))


def response_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.response_time_quantiles(tables.current_incidents(spark, folder, ["battalion", "alarm_dttm", "arrival_dttm"]))


def neighborhood_losses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.neighborhood_losses(tables.current_incidents(spark, folder, ["neighborhood_district", "estimated_property_loss", "estimated_contents_loss"]))


def supervisor_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supervisor_district_counts(tables.current_incidents(spark, folder, ["supervisor_district"]))


def situation_durations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.situation_durations(tables.current_incidents(spark, folder, ["primary_situation", "alarm_dttm", "close_dttm"]))


def alarm_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alarm_hour_profile(tables.current_incidents(spark, folder, ["alarm_dttm"]))


def casualties_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    return reports.casualties_by_neighborhood(tables.current_incidents(spark, folder, ["neighborhood_district", "fire_fatalities", "fire_injuries", "civilian_fatalities", "civilian_injuries"]))


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_addresses(tables.current_incidents(spark, folder, ["address", "incident_number"]))


def monthly_battalion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_battalion_rollup(tables.current_incidents(spark, folder, ["incident_date", "battalion"]))


def battalion_district_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.battalion_district_cube(tables.current_incidents(spark, folder, ["battalion", "supervisor_district"]))


def point_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return reports.point_grid_density(tables.current_incidents(spark, folder, ["point_location"]))


def fire_detector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fire_detector_summary(tables.current_incidents(spark, folder, ["detectors_present", "detector_operation", "civilian_injuries"]))


def station_area_workload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_area_workload(tables.current_incidents(spark, folder, ["station_area", "alarm_dttm", "close_dttm", "suppression_units", "ems_units", "other_units"]))


# Dictionary ------------------------------------------------------------------


def dictionary_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct type label (NULL included), the Spark type it reads as, and its field count."""
    d = tables.dictionary_table(spark, folder)
    return d.groupBy("data_type").agg(F.count(F.lit(1)).alias("fields")).select(
        "data_type", type_name_col(F.col("data_type")).alias("spark_type"), "fields"
    )


def dictionary_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The extract schema as rows: position, source name, Spark type, nullable."""
    rows = numbered(tables.dictionary_table(spark, folder))
    return rows.select(
        "position",
        "field_name",
        type_name_col(F.col("data_type")).alias("spark_type"),
        F.lit(True).alias("nullable"),
    )


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Business column name of each dictionary field, in field order."""
    rows = numbered(tables.dictionary_table(spark, folder))
    return rows.select(
        "position",
        F.col("field_name").alias("source_name"),
        normalize_name_col(F.col("field_name")).alias("column_name"),
    )


# Parsing --------------------------------------------------------------------


def _columns_of_type(spark: SparkSession, folder: str, dtype) -> list[str]:
    d = tables.load_dictionary(spark, folder)
    raw_names = tables.raw_field_names(spark, folder)
    return [r for r, f in zip(raw_names, d.fields) if not f.is_point and isinstance(f.read_type, dtype)]


def parse_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incident-date texts, their parsed date and row count."""
    counts = text_counts(tables.raw_extract(spark, folder), ["incident_date"], "rows")
    return counts.select("raw", parse_date(F.col("raw")).alias("value"), "rows")


def parse_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date-and-time texts over the five timestamp fields, parsed, with cell counts."""
    cols = _columns_of_type(spark, folder, TimestampNTZType)
    counts = text_counts(tables.raw_extract(spark, folder), cols, "cells")
    return counts.select("raw", parse_timestamp(F.col("raw")).alias("value"), "cells")


def parse_integer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts over the Integer fields, parsed to int, with cell counts."""
    cols = _columns_of_type(spark, folder, IntegerType)
    counts = text_counts(tables.raw_extract(spark, folder), cols, "cells")
    return counts.select("raw", parse_integer(F.col("raw")).alias("value"), "cells")


def parse_numeric_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct money texts, parsed to 32-bit float, with cell counts."""
    cols = _columns_of_type(spark, folder, FloatType)
    counts = text_counts(tables.raw_extract(spark, folder), cols, "cells")
    return counts.select("raw", parse_float(F.col("raw")).alias("value"), "cells")


def _point_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = tables.load_dictionary(spark, folder)
    raw_names = tables.raw_field_names(spark, folder)
    cols = [r for r, f in zip(raw_names, d.fields) if f.is_point]
    return text_counts(tables.raw_extract(spark, folder), cols, "rows")


def parse_wkt_point_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct point texts with longitude x and latitude y; malformed text fails the job."""
    p = parse_wkt_point(F.col("raw"))
    return _point_counts(spark, folder).select("raw", p["x"].alias("x"), p["y"].alias("y"), "rows")


def format_point_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct point texts and their '(x, y)' database literal."""
    return _point_counts(spark, folder).select(
        "raw", format_point(parse_wkt_point(F.col("raw"))).alias("point_text")
    )


def point_from_literal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct '(x, y)' literals rendered from the extract's points, read back to numbers."""
    lits = format_point_report(spark, folder).where(F.col("point_text").isNotNull())
    p = parse_point_literal(F.col("literal"))
    return (
        lits.select(F.col("point_text").alias("literal"))
        .distinct()
        .select("literal", p["x"].alias("x"), p["y"].alias("y"))
    )


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary field: filled raw cells and cells that typing turned into NULL."""
    d = tables.load_dictionary(spark, folder)
    bound = tables.extract_fields(spark, folder, d)
    raw_names = tables.raw_field_names(spark, folder)
    failed = failed_cells(bound, d, empty_point_fails=True)
    aggs = []
    for i, f in enumerate(d.fields):
        raw = F.col(f"`{f.name}`")
        aggs.append(F.count(raw).alias(f"n{i}"))
        aggs.append(F.count(F.when(failed[f.name], 1)).alias(f"f{i}"))
    totals = bound.agg(*aggs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(f.position).alias("position"),
                F.lit(raw_names[i]).alias("column_name"),
                F.lit(f.label).cast("string").alias("data_type"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"f{i}").alias("failed"),
            )
            for i, f in enumerate(d.fields)
        ]
    )
    return totals.select(F.explode(per_field).alias("r")).select("r.*")


def dictionary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary field: filled cells, and how many of them each dictionary type can read.

    Each distinct text of a field is tried once, whatever the number of its cells.
    """
    d = tables.load_dictionary(spark, folder)
    names = tables.raw_field_names(spark, folder)
    cells = F.array(*[F.struct(F.lit(f.position).alias("position"), F.col(f"`{c}`").alias("raw")) for f, c in zip(d.fields, names)])
    texts = tables.raw_extract(spark, folder).select(F.explode(cells).alias("c")).select("c.*").groupBy("position", "raw").agg(F.count("raw").alias("cells"))
    readers = {
        "as_integer": parse_integer, "as_numeric": parse_float, "as_date": parse_date, "as_timestamp": parse_timestamp,
        "as_point": lambda c: parse_wkt_point(c, lenient=True),
    }
    fits = [F.sum(F.when(read(F.col("raw")).isNotNull(), F.col("cells")).otherwise(0)).alias(n) for n, read in readers.items()]
    counts = texts.groupBy("position").agg(F.sum("cells").alias("non_null"), *fits)
    fields = spark.createDataFrame([(f.position, c, f.label) for f, c in zip(d.fields, names)], "position int, column_name string, data_type string")
    found = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ["non_null", *readers]]
    return fields.join(counts, "position", "left").select("position", "column_name", "data_type", *found)


# Extract checks and profiles -------------------------------------------------


def dimension_members(spark: SparkSession, folder: str, field: str = "battalion") -> DataFrame:
    """Distinct non-NULL values of any extract column, by exact text, and their rows.

    Only ``incident_date``, a dimension of real days, is parsed first.
    """
    text = F.col(f"`{field}`")
    member = parse_date(text) if field == "incident_date" else text
    return (
        tables.raw_extract(spark, folder).select(member.cast("string").alias("member"))
        .where(F.col("member").isNotNull())
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dated_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each requested execution date's file holds (0 for a missing or empty file)."""
    per_file = (
        tables.raw_extract(spark, folder)
        .groupBy(F.col(EXTRACT_DATE).alias("execution_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    runs = tables.read_table(spark, folder, "run_requests").select("execution_date").distinct()
    return runs.join(per_file, "execution_date", "left").select(
        "execution_date",
        batch_date_of(F.col("execution_date")).alias("batch_date"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure IDs held by more than one row of the same extract file."""
    return check_unique(tables.raw_extract(spark, folder), ["extract_date", "id"])


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, rows with a NULL incident number or ID (files without any are absent)."""
    return check_not_null(tables.raw_extract(spark, folder), ["incident_number", "id"], by=["extract_date"])


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, distinct lines over all columns, and repeated lines."""
    return repeated_lines(tables.raw_extract(spark, folder), EXTRACT_DATE)


def data_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract column: filled cells, distinct texts and longest value in characters."""
    return column_profile(tables.raw_extract(spark, folder))


def exposure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with more than one distinct exposure number, and the largest."""
    raw = tables.raw_extract(spark, folder)
    exp = parse_integer(F.col("exposure_number"))
    return (
        raw.where(F.col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(F.count_distinct(exp).alias("exposures"), F.max(exp).alias("max_exposure"))
        .where(F.col("exposures") > 1)
    )


def approx_daily_distinct_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct incident numbers per parsed incident date."""
    raw = tables.raw_extract(spark, folder)
    return raw.groupBy(parse_date(F.col("incident_date")).alias("incident_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _approx_distinct("incident_number", DAILY_INCIDENTS_LG_K).alias("incidents"),
    )


def distinct_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct address texts per battalion text."""
    raw = tables.raw_extract(spark, folder)
    return raw.groupBy("battalion").agg(
        F.count(F.lit(1)).alias("rows"),
        _approx_distinct("address", ADDRESSES_LG_K).alias("addresses"),
    )


def time_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows whose arrival or close precedes the alarm, and unparsed alarms."""
    raw = tables.raw_extract(spark, folder)
    alarm = parse_timestamp(F.col("alarm_dttm"))
    arrival = parse_timestamp(F.col("arrival_dttm"))
    close = parse_timestamp(F.col("close_dttm"))
    return (
        raw.select(EXTRACT_DATE, F.col("alarm_dttm").alias("alarm_text"), alarm.alias("alarm"),
                   arrival.alias("arrival"), close.alias("close"))
        .groupBy(EXTRACT_DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("arrival") < F.col("alarm"), 1)).alias("arrival_before_alarm"),
            F.count(F.when(F.col("close") < F.col("alarm"), 1)).alias("close_before_alarm"),
            F.count(F.when(F.col("alarm_text").isNotNull() & F.col("alarm").isNull(), 1)).alias("unparsed_alarm"),
        )
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and lateness in days: exposure IDs first sent in that file that late."""
    raw = tables.raw_extract(spark, folder)
    inc = parse_date(F.col("incident_date"))
    # The smallest (file, date is NULL, date) picks the first file and, within it,
    # the earliest date that parses; a map-side combined aggregate.
    first = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct(F.col(EXTRACT_DATE).alias("f"), inc.isNull().alias("n"), inc.alias("d"))).alias("m"))
        .select(F.col("m.f").alias(EXTRACT_DATE), F.col("m.d").alias("incident_date"))
    )
    late = F.datediff(batch_date_of(F.col(EXTRACT_DATE)), F.col("incident_date")).cast("int")
    return first.groupBy(EXTRACT_DATE, late.alias("days_late")).agg(F.count(F.lit(1)).alias("ids"))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure IDs sent in two or more versions, with sends and first and last files."""
    raw = tables.raw_extract(spark, folder)
    fields = tables.raw_field_names(spark, folder)
    summary = version_summary(raw, "id", fields, EXTRACT_DATE, parse_timestamp(F.col("data_as_of")))
    return summary.select(F.col("_k").alias("id"), "versions", "sends", "first_extract", "last_extract", "latest_data_as_of")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: exposure IDs new, changed since an earlier file, or resent unchanged.

    The time a file was made is no part of a record, so it is not compared.
    """
    raw = tables.raw_extract(spark, folder)
    fields = [c for c in tables.raw_field_names(spark, folder) if c != "data_loaded_at"]
    return snapshot_classes(raw, "id", fields, EXTRACT_DATE)


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per exposure ID and file: the fields that changed since the ID's file before, with old and new texts."""
    from starload.operators import profile

    raw = tables.raw_extract(spark, folder)
    fields = [c for c in raw.columns if c not in ("id", EXTRACT_DATE, "data_loaded_at")]
    return profile.field_changes(raw, "id", fields, EXTRACT_DATE).withColumnRenamed("previous", "previous_extract")


# Warehouse loads ---------------------------------------------------------------

DEFAULT_EXECUTION_DATE = "20241101"


def _warehouse(spark: SparkSession, folder: str):
    from starload.plans.warehouse import Warehouse

    d = tables.load_dictionary(spark, folder)
    return Warehouse.isolated(spark, d).setup(), d


def _date(execution_date: str):
    import datetime as dt

    return dt.datetime.strptime(execution_date, "%Y%m%d").date()


def loaded_warehouse(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE):
    """A fresh warehouse with one day's extract loaded."""
    wh, d = _warehouse(spark, folder)
    wh.daily_load(tables.extract_fields(spark, folder, d), execution_date)
    return wh


def fully_loaded_warehouse(spark: SparkSession, folder: str):
    """A fresh warehouse with every extract file loaded once."""
    wh, d = _warehouse(spark, folder)
    wh.load_batches(tables.extract_fields(spark, folder, d), _extract_dates(spark, folder))
    return wh


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create both layers with their six empty tables; list every column and its type."""
    wh, _ = _warehouse(spark, folder)
    return wh.table_columns()


def daily_load(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Load one day's extract into an empty warehouse and report the six tables' sizes."""
    return loaded_warehouse(spark, folder, execution_date).table_sizes()


def fact_load(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """The fact rows one day's load writes: key, ID, the four dimension keys and batch."""
    wh = loaded_warehouse(spark, folder, execution_date)
    cols = [TABLE_ID_COL, "id", *[d.foreign_key for d in wh.dimensions], BATCH_DATE]
    return spark.table(wh.fact).where(F.col(BATCH_DATE) == F.lit(_date(execution_date))).select(*cols)


TABLE_ID_COL = "_table_id"


def conform_to_table(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Fact rows of one day as the lookups produce them, aligned by name to the fact table."""
    wh, d = _warehouse(spark, folder)
    batch = _date(execution_date)
    wh.land(tables.extract_fields(spark, folder, d).transform(lambda x: _day(x, execution_date)), batch)
    landed = wh.landing_rows(batch)
    wh.load_dimensions(landed)
    built = wh.fact_rows(landed)
    conformed = wh.conform_fact(built)
    return conformed.select(TABLE_ID_COL, "id", *[x.foreign_key for x in wh.dimensions], BATCH_DATE)


def _day(extract: DataFrame, execution_date: str) -> DataFrame:
    from starload.sources.extract import dated_batch

    return dated_batch(extract, execution_date).drop(EXTRACT_DATE)


def star_view(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Fact rows of one day's load with each dimension key replaced by its member."""
    wh = loaded_warehouse(spark, folder, execution_date)
    view = wh.star_view(_date(execution_date))
    return view.select(TABLE_ID_COL, "id", *[x.member for x in wh.dimensions], BATCH_DATE)


def battalion_summary(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Rows, suppression units and property loss per battalion of one loaded day, through the star."""
    from starload.model import dimension

    wh = loaded_warehouse(spark, folder, execution_date)
    spec = dimension("battalion")
    fact = spark.table(wh.fact).where(F.col(BATCH_DATE) == F.lit(_date(execution_date)))
    dim = spark.table(wh.dim(spec))
    joined = fact.join(dim, fact[spec.foreign_key] == dim[TABLE_ID_COL], "left")
    return joined.groupBy(fact[spec.foreign_key].alias("battalion_id"), dim[spec.member].alias("battalion")).agg(
        F.count(F.lit(1)).alias("incident_rows"),
        F.sum("suppression_units").cast("long").alias("suppression_units"),
        F.sum(F.col("estimated_property_loss").cast("double")).alias("property_loss"),
    )


def dimension_lookup(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Per battalion text of one day: the surrogate key its rows get, and how many rows."""
    from starload.model import dimension

    wh, d = _warehouse(spark, folder)
    spec = dimension("battalion")
    batch = _date(execution_date)
    wh.land(_day(tables.extract_fields(spark, folder, d), execution_date), batch)
    landed = wh.landing_rows(batch)
    wh.load_dimensions(landed, [spec])
    dim = spark.table(wh.dim(spec)).select(F.col(spec.member).alias("_m"), F.col(TABLE_ID_COL).alias("battalion_id"))
    rows = landed.select(F.col(spec.source).alias("battalion"))
    looked = rows.join(dim, rows["battalion"] == dim["_m"], "left")
    return looked.groupBy("battalion", "battalion_id").agg(F.count(F.lit(1)).alias("rows"))


def _prior_members(spark: SparkSession, folder: str, spec, member_type) -> DataFrame:
    prior = tables.read_table(spark, folder, "prior_members").where(F.col("dimension") == spec.name)
    return prior.select(
        F.col("table_id").alias(TABLE_ID_COL), F.col("member").cast(member_type).alias(spec.member)
    ).distinct()


def dimension_load(
    spark: SparkSession, folder: str, dimension_name: str = "battalion", execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """A dimension seeded with its existing members after one day's new members are added."""
    from starload.model import dimension

    wh, d = _warehouse(spark, folder)
    spec = dimension(dimension_name)
    wh.seed_dimension(spec, _prior_members(spark, folder, spec, wh.dimension_schema(spec)[spec.member].dataType))
    batch = _date(execution_date)
    wh.land(_day(tables.extract_fields(spark, folder, d), execution_date), batch)
    wh.load_dimensions(wh.landing_rows(batch), [spec])
    return spark.table(wh.dim(spec)).select(
        F.col(TABLE_ID_COL).alias("table_id"), F.col(spec.member).cast("string").alias("member")
    )


def dimension_keys(spark: SparkSession, folder: str, dimension_name: str = "neighborhood_district") -> DataFrame:
    """Existing members with their keys plus every new member over all extracts, keyed above them."""
    from starload.model import dimension
    from starload.operators.keys import key_new_members, new_members

    spec = dimension(dimension_name)
    d = tables.load_dictionary(spark, folder)
    f = d.field(spec.source)
    prior = _prior_members(spark, folder, spec, f.landing_type)
    cands = tables.extract_fields(spark, folder, d).select(typed_value(F.col(f"`{f.name}`"), f).alias(spec.member))
    top = prior.agg(F.max(TABLE_ID_COL)).first()[0] or 0
    fresh = key_new_members(new_members(cands, prior, spec.member), spec.member, TABLE_ID_COL, top + 1)
    both = prior.select(spec.member, TABLE_ID_COL, F.lit(False).alias("is_new")).unionByName(
        fresh.select(spec.member, TABLE_ID_COL, F.lit(True).alias("is_new"))
    )
    return both.select(
        F.col(spec.member).cast("string").alias("member"), F.col(TABLE_ID_COL).alias("table_id"), "is_new"
    )


# Of the stored extract that daily loads read.
ROW_GROUP_BYTES = 8 * 2**20


def _typed_extract(spark: SparkSession, folder: str, d, days: list[str] | None = None):
    """The extract (or its files of some days), typed once and stored by extract date, so that each load reads only its own day.

    Row groups are small, so that many tasks can share the load of a large day.
    """
    from starload.operators.typing import type_fields
    from starload.operators.writing import write_partitioned
    from starload.plans.warehouse import ensure_checkpoint_dir

    rows = tables.extract_fields(spark, folder, d)
    typed = type_fields(rows if days is None else rows.where(F.col(EXTRACT_DATE).isin(days)), d)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/typed-extract-{uuid.uuid4().hex}"
    write_partitioned(typed, EXTRACT_DATE, path, **{"parquet.block.size": ROW_GROUP_BYTES})
    return spark.read.schema(typed.schema).parquet(path)


def _extract_dates(spark: SparkSession, folder: str) -> list[str]:
    """The files present in the extract, in date order (one row per file)."""
    rows = tables.raw_extract(spark, folder).select(EXTRACT_DATE).distinct().orderBy(EXTRACT_DATE).collect()
    return [r[0] for r in rows]


def fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load every file once; per batch, its fact rows and key range.

    Keys follow from the batch date, so all files are loaded together.
    """
    wh, d = _warehouse(spark, folder)
    wh.load_batches(tables.extract_fields(spark, folder, d), _extract_dates(spark, folder))
    return spark.table(wh.fact).groupBy(BATCH_DATE).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(TABLE_ID_COL).alias("distinct_keys"),
        F.min(TABLE_ID_COL).alias("min_key"),
        F.max(TABLE_ID_COL).alias("max_key"),
    )


def _requested_runs(spark: SparkSession, folder: str) -> list[str]:
    """Execution dates of the run requests in ``run_id`` order (a small control table)."""
    runs = tables.read_table(spark, folder, "run_requests").orderBy("run_id").select("execution_date")
    return [r[0] for r in runs.collect()]


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every requested run in order on one warehouse; report rows per batch."""
    wh, d = _warehouse(spark, folder)
    extract = _typed_extract(spark, folder, d)
    for day in _requested_runs(spark, folder):
        wh.daily_load(extract, day, typed=True)
    return wh.batch_counts()


def rollback_batch(
    spark: SparkSession, folder: str, first: str = "20241101", last: str = "20241110", removed: str = "20241105"
) -> DataFrame:
    """Load a range of days in order, then remove one batch from landing and fact."""
    wh, d = _warehouse(spark, folder)
    days = [day for day in _extract_dates(spark, folder) if first <= day <= last]
    extract = _typed_extract(spark, folder, d, days)
    for day in days:
        wh.daily_load(extract, day, typed=True)
    wh.rollback(_date(removed))
    return wh.batch_counts()


def star_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Land every file, lose the business layer, rebuild it from landing; report table sizes."""
    wh, d = _warehouse(spark, folder)
    rows = tables.extract_fields(spark, folder, d).withColumn(BATCH_DATE, batch_date_of(F.col(EXTRACT_DATE)))
    wh.land_all(rows.drop(EXTRACT_DATE))
    wh.drop_business()
    wh.rebuild_business()
    return wh.table_sizes()


def quarantine_bad_rows(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Land every row of a day (points leniently) and quarantine rows with unparseable fields."""
    from starload.model import LANDING_LAYER
    from starload.plans.quality import quarantine_rows
    from starload.plans.warehouse import QUARANTINE_TABLE

    wh, d = _warehouse(spark, folder)
    batch = _date(execution_date)
    day = _day(tables.extract_fields(spark, folder, d), execution_date)
    wh.land(day, batch, lenient_points=True)
    bad = quarantine_rows(day.withColumn(EXTRACT_DATE, F.lit(execution_date)), d, tables.raw_field_names(spark, folder))
    wh.replace_batch(LANDING_LAYER, QUARANTINE_TABLE, bad, batch)
    return spark.table(wh.quarantine).where(F.col(BATCH_DATE) == F.lit(batch)).select("extract_date", "id", "bad_fields")


# Audit ------------------------------------------------------------------------


def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per extract file: what a delivery brought and how clean it was.

    ``rows``; ``distinct_ids`` (non-NULL exposure IDs); ``repeated_lines``
    (rows minus distinct rows over all columns); ``bad_rows`` (rows with a
    field that does not parse, POINT EMPTY not counted); ``new_ids`` (IDs no
    earlier file held). Three aggregations, each combined map-side, joined
    on the file date (one row per file each).
    """
    from starload.operators.typing import failed_cells

    d = tables.load_dictionary(spark, folder)
    raw = tables.raw_extract(spark, folder)
    bound = tables.extract_fields(spark, folder, d)
    failed = failed_cells(bound, d, empty_point_fails=False)
    any_failed = F.lit(False)
    for f in d.fields:
        any_failed = any_failed | failed[f.name]
    per_file = bound.groupBy(EXTRACT_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("ID")).alias("distinct_ids"),
        F.count(F.when(any_failed, 1)).alias("bad_rows"),
    )
    repeats = repeated_lines(raw, EXTRACT_DATE).select(EXTRACT_DATE, F.col("repeated").alias("repeated_lines"))
    firsts = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(EXTRACT_DATE).alias(EXTRACT_DATE))
        .groupBy(EXTRACT_DATE)
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return (
        per_file.join(repeats, EXTRACT_DATE, "left")
        .join(firsts, EXTRACT_DATE, "left")
        .select(
            EXTRACT_DATE,
            "rows",
            "distinct_ids",
            "repeated_lines",
            "bad_rows",
            F.coalesce(F.col("new_ids"), F.lit(0)).cast("long").alias("new_ids"),
        )
    )


def dimension_merge(spark: SparkSession, folder: str, dimension_name: str = "battalion") -> DataFrame:
    """Load every file once, then merge a dimension's members that differ only in case or outer spaces."""
    from starload.model import dimension

    wh, d = _warehouse(spark, folder)
    wh.load_batches(tables.extract_fields(spark, folder, d), _extract_dates(spark, folder))
    return wh.merge_members(dimension(dimension_name))


def exposure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each exposure's record to the history table; list when each was valid."""
    wh, d = _warehouse(spark, folder)
    wh.write_history(tables.typed_rows(spark, folder, d))
    return spark.table(wh.history).select(ID_FIELD, "valid_from", "valid_to", VERSION_FIELD)


def loss_development(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract and incident month: the exposures and losses known by then."""
    from starload.plans.history import loss_by_extract

    fields = [ID_FIELD, VERSION_FIELD, "Incident Date", "Estimated Property Loss", "Estimated Contents Loss"]
    return loss_by_extract(tables.typed_rows(spark, folder, fields=fields))


def concurrent_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Per battalion and day: the most incidents open at the moment of an alarm."""
    from starload.plans import staffing

    return staffing.concurrent_incidents(tables.current_incidents(spark, folder, ["incident_number", "battalion", "alarm_dttm", "close_dttm"]))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents to expect per battalion and day in the coming week, with the last four weeks to compare."""
    from starload.plans import staffing

    return staffing.demand_forecast(tables.current_incidents(spark, folder, ["incident_number", "battalion", "incident_date"]))


def repeat_calls(spark: SparkSession, folder: str) -> DataFrame:
    """For each incident, the last earlier one at the same address."""
    from starload.plans import related

    return related.repeat_calls(tables.current_incidents(spark, folder, ["address", "incident_number", "alarm_dttm"]))


def nearby_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of incidents within 500 metres and 60 minutes of each other."""
    from starload.plans import related

    return related.nearby_incidents(tables.current_incidents(spark, folder, ["incident_number", "alarm_dttm", "point_location"]))


def landing_load(spark: SparkSession, folder: str, execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """The typed rows that landing holds after one day's extract is landed."""
    wh, d = _warehouse(spark, folder)
    batch = _date(execution_date)
    wh.land(_day(tables.extract_fields(spark, folder, d), execution_date), batch)
    return wh.landing_rows(batch)
