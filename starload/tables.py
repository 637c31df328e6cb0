"""Reading the input tables of a load from a folder of Parquet files.

A folder holds one Parquet table per name (``field_dictionary``,
``incident_extract``, ``run_requests``, ``prior_members``). The helpers here
turn them into the shapes the operators take: a dictionary, the extract bound
to its fields, typed rows, and current rows under business names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import ID_FIELD, VERSION_FIELD
from starload.operators.current import latest_per_key
from starload.operators.typing import type_fields
from starload.sources.dictionary import Dictionary, read_dictionary
from starload.sources.extract import BATCH_DATE, EXTRACT_DATE, batch_date_of, field_columns, read_extract_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dictionary_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "field_dictionary")


def load_dictionary(spark: SparkSession, folder: str) -> Dictionary:
    return read_dictionary(dictionary_table(spark, folder))


def raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The extract table as stored: ``extract_date`` and raw text under its own names."""
    return read_table(spark, folder, "incident_extract")


def extract_fields(spark: SparkSession, folder: str, dictionary: Dictionary | None = None) -> DataFrame:
    """The extract bound to the dictionary's source names, still text."""
    d = dictionary or load_dictionary(spark, folder)
    return read_extract_table(raw_extract(spark, folder), d)


def raw_field_names(spark: SparkSession, folder: str, dictionary: Dictionary | None = None) -> list[str]:
    """The extract table's own column names of the fields, in dictionary order."""
    d = dictionary or load_dictionary(spark, folder)
    return field_columns(raw_extract(spark, folder), d)


def typed_rows(
    spark: SparkSession,
    folder: str,
    dictionary: Dictionary | None = None,
    lenient_points: bool = False,
    fields: list[str] | None = None,
) -> DataFrame:
    """Extract rows typed as landing stores them, with ``batch_date`` from the file date.

    ``fields`` (source names) limits the result to those fields, so the scan
    reads and types only them; all fields by default.
    """
    d = dictionary or load_dictionary(spark, folder)
    bound = extract_fields(spark, folder, d)
    names = d.names if fields is None else [n for n in d.names if n in set(fields)]
    typed = type_fields(bound.select(EXTRACT_DATE, *[F.col(f"`{n}`") for n in names]), d, lenient_points=lenient_points)
    return typed.select(*[F.col(f"`{n}`") for n in names], batch_date_of(F.col(EXTRACT_DATE)).alias(BATCH_DATE))


def to_business_names(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Rename the dictionary fields of ``df`` to their business names."""
    mapping = dict(zip(dictionary.names, dictionary.business_names()))
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def current_incidents(
    spark: SparkSession, folder: str, columns: list[str] | None = None, dictionary: Dictionary | None = None
) -> DataFrame:
    """One current row per exposure ID over all extracts, under business names.

    ``columns`` (business names) are the columns a report needs; only those,
    plus the ID and version that decide the current row, are read, typed and
    carried through the reduction. All columns by default.
    """
    d = dictionary or load_dictionary(spark, folder)
    to_source = dict(zip(d.business_names(), d.names))
    fields = None
    if columns is not None:
        fields = sorted({to_source[c] for c in columns if c in to_source} | {ID_FIELD, VERSION_FIELD})
    current = latest_per_key(typed_rows(spark, folder, d, fields=fields), ID_FIELD, VERSION_FIELD, BATCH_DATE)
    return to_business_names(current, d)
