"""Extract files: raw text rows bound to dictionary fields by position.

An extract arrives either as CSV files (one per day, header line first) or as
a table of raw text with an ``extract_date`` column naming the file each line
came from. Either way every field is read as text and bound to the dictionary
by position; typing happens afterwards with strict native parsers, so one scan
serves landing, dimensions and fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.dictionary import Dictionary

EXTRACT_DATE = "extract_date"
BATCH_DATE = "batch_date"
# How an execution date names its day, and how it is read as a date.
EXECUTION_DATE_PATTERN = "yyyyMMdd"


def batch_date_of(execution_date) -> F.Column:
    """``yyyyMMdd`` text (a value or a column) as a date; malformed text gives NULL."""
    c = F.lit(execution_date) if isinstance(execution_date, str) else execution_date
    return F.try_to_date(c, EXECUTION_DATE_PATTERN)


def bind_by_position(
    raw: DataFrame, dictionary: Dictionary, keep: tuple[str, ...] = (EXTRACT_DATE,)
) -> DataFrame:
    """Rename the raw text columns, in order, to the dictionary's source names.

    Columns named in ``keep`` are carried through under their own names and do
    not take part in the positional binding.
    """
    data_cols = [c for c in raw.columns if c not in keep]
    if len(data_cols) != len(dictionary):
        raise ValueError(
            f"extract has {len(data_cols)} fields but the dictionary has {len(dictionary)}"
        )
    kept = [F.col(c) for c in raw.columns if c in keep]
    bound = [F.col(f"`{c}`").cast("string").alias(f.name) for c, f in zip(data_cols, dictionary.fields)]
    return raw.select(*kept, *bound)


def table_column_name(field_name: str) -> str:
    """How an extract table names a field's column: lower case, spaces as '_'."""
    return field_name.lower().replace(" ", "_")


def field_columns(raw: DataFrame, dictionary: Dictionary, keep: tuple[str, ...] = (EXTRACT_DATE,)) -> list[str]:
    """The raw table's column for each dictionary field, in dictionary order.

    Columns are matched by their derived names when every field has one;
    where none has, the table is taken to hold the fields in dictionary order.
    A table that names only some of the fields is an error, as its order
    cannot be told.
    """
    data_cols = [c for c in raw.columns if c not in keep]
    wanted = [table_column_name(f.name) for f in dictionary.fields]
    if set(wanted) <= set(data_cols) and len(set(wanted)) == len(wanted):
        return wanted
    if len(data_cols) != len(dictionary):
        raise ValueError(
            f"extract has {len(data_cols)} fields but the dictionary has {len(dictionary)}"
        )
    if set(wanted) & set(data_cols):
        raise ValueError(f"extract lacks columns for the fields {sorted(set(wanted) - set(data_cols))}")
    return data_cols


def read_extract_table(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Raw extract table -> ``extract_date`` plus the fields under their source names, as text.

    A table names each field's column after the field, so columns are bound
    by that name; a file is bound by position (see :func:`bind_by_position`).
    """
    cols = field_columns(raw, dictionary)
    return raw.select(
        F.col(EXTRACT_DATE),
        *[F.col(f"`{c}`").cast("string").alias(f.name) for c, f in zip(cols, dictionary.fields)],
    )


def dated_batch(extract: DataFrame, execution_date: str) -> DataFrame:
    """One day's file: rows whose ``extract_date`` is the execution date, tagged with ``batch_date``.

    The filter is on a plain column, so it reaches the Parquet scan. A day with
    no rows gives an empty batch, not an error.
    """
    return extract.where(F.col(EXTRACT_DATE) == execution_date).withColumn(
        BATCH_DATE, batch_date_of(execution_date)
    )


def read_extract_csv(
    spark: SparkSession, paths: str | list[str], dictionary: Dictionary, enforce_header: bool = False
) -> DataFrame:
    """Read extract CSV files as text under the dictionary's names, by position.

    Fields bind by position and header names are ignored unless
    ``enforce_header`` is set, in which case Spark rejects a file whose header
    differs from the dictionary. Short rows are padded with NULL and extra
    fields dropped; an empty field is NULL. Quotes are escaped by doubling.
    """
    return (
        spark.read.schema(dictionary.text_schema())
        .options(
            header=True,
            escape='"',
            mode="PERMISSIVE",
            enforceSchema=not enforce_header,
        )
        .csv(paths)
    )


# Header checks ----------------------------------------------------------------

# Where a file's extract date sits in its path: 'Fire_Incidents_20241029.csv'
# or a partition folder 'extract_date=20241029/'.
FILE_DATE_PATTERN = r"[=_]([0-9]{8})(?:\.csv)?(?:/|$)"


def file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The header line of every CSV file under ``paths``: ``file``, ``header`` (raw text).

    A file's header is its first line: the smallest scan position among the
    lines of the file's first split. ``min_by`` is a map-side combined
    aggregate, so only one row per file and task is shuffled.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value"),
    )
    return lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "pos").alias("header"))


def header_matches(header: F.Column, dictionary: Dictionary) -> F.Column:
    """True when a header line names exactly the dictionary's fields, in order."""
    n = len(dictionary)
    schema = ", ".join(f"c{i} string" for i in range(n + 1))
    parsed = F.from_csv(header, schema, {"escape": '"'})
    expected = [F.lit(name) for name in dictionary.names]
    same = F.lit(True)
    for i, e in enumerate(expected):
        same = same & F.coalesce(parsed[f"c{i}"] == e, F.lit(False))
    return same & parsed[f"c{n}"].isNull()


def read_extract_csv_checked(
    spark: SparkSession, paths: str | list[str], dictionary: Dictionary, date_pattern: str = FILE_DATE_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """Read extract CSV files, rejecting whole files whose header differs from the dictionary.

    Returns ``(rows, report)``: the rows of accepted files, bound by position
    and tagged with ``extract_date`` from the file path, and one report row
    per file with ``extract_date``, ``header_ok`` and ``rows_loaded``.
    """
    verdict = file_headers(spark, paths).select(
        "file", header_matches(F.col("header"), dictionary).alias("header_ok")
    )
    rows = read_extract_csv(spark, paths, dictionary).withColumn("file", F.col("_metadata.file_path"))
    per_file = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    report = verdict.join(per_file, "file", "left").select(
        F.regexp_extract("file", date_pattern, 1).alias(EXTRACT_DATE),
        "header_ok",
        F.when(F.col("header_ok"), F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )
    accepted = verdict.where("header_ok").select("file")
    kept = rows.join(accepted, "file", "left_semi").select(
        F.regexp_extract("file", date_pattern, 1).alias(EXTRACT_DATE), *[F.col(f"`{n}`") for n in dictionary.names]
    )
    return kept, report


# Daily files --------------------------------------------------------------------

# How a daily extract file is named, by its execution date.
DAILY_FILE_TEMPLATE = "Fire_Incidents_{date}.csv"


def daily_file_path(folder: str, execution_date: str, template: str = DAILY_FILE_TEMPLATE) -> str:
    """Path of one day's extract file in ``folder``."""
    return f"{folder.rstrip('/')}/{template.format(date=execution_date)}"


def read_daily_csv(spark: SparkSession, folder: str, execution_date: str, dictionary: Dictionary) -> DataFrame:
    """One day's CSV file as raw text fields plus ``extract_date``, ready for a daily load."""
    rows = read_extract_csv(spark, daily_file_path(folder, execution_date), dictionary)
    return rows.select(F.lit(execution_date).alias(EXTRACT_DATE), *[F.col(f"`{n}`") for n in dictionary.names])


def read_csv_untyped(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files with names from their header and every column as text (no dictionary)."""
    return spark.read.options(header=True, escape='"').csv(paths)


def read_typed_csv(spark: SparkSession, paths: str | list[str], dictionary: Dictionary, lenient_points: bool = False) -> DataFrame:
    """CSV files bound by position and typed as landing stores them."""
    from starload.operators.typing import type_fields

    return type_fields(read_extract_csv(spark, paths, dictionary), dictionary, lenient_points=lenient_points)
