"""The data dictionary: ordered field names and type labels that define the extract.

The dictionary is declared in data and read at run time. Its row order is the
column order of every extract file, so rows are numbered as they are scanned
and never re-sorted by content. Definitions and notes are prose and ignored.
A dictionary is metadata (tens to hundreds of rows), so it is collected once
to the driver to build schemas.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starload.functions.names import normalize_names
from starload.functions.points import POINT_TYPE
from starload.functions.types import COORDINATES_LABEL, DEFAULT_TYPE_LABELS, spark_type_for

# Header of the dictionary as a CSV file, in column order.
CSV_HEADER = ("Field Name", "Data Type", "Definition", "Notes")


@dataclass(frozen=True)
class Field:
    """One dictionary row: its 1-based position, source name and type."""

    position: int
    name: str
    label: str | None
    read_type: DataType

    @property
    def is_point(self) -> bool:
        return self.label == COORDINATES_LABEL

    @property
    def landing_type(self) -> DataType:
        """Type in the landing table: points become a struct, the rest keep their read type."""
        return POINT_TYPE if self.is_point else self.read_type


@dataclass(frozen=True)
class Dictionary:
    """Ordered fields of an extract."""

    fields: tuple[Field, ...]

    def __len__(self) -> int:
        return len(self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def text_schema(self) -> StructType:
        """Every field as nullable text: how the raw file is read, by position."""
        return StructType([StructField(f.name, StringType(), True) for f in self.fields])

    def read_schema(self) -> StructType:
        """Nullable fields under the dictionary's types (Coordinates as string)."""
        return StructType([StructField(f.name, f.read_type, True) for f in self.fields])

    def landing_schema(self) -> StructType:
        """Nullable fields as the landing table stores them."""
        return StructType([StructField(f.name, f.landing_type, True) for f in self.fields])

    def business_names(self) -> list[str]:
        """Fact column names for the fields, in field order."""
        return normalize_names(self.names)


def type_name_col(label: Column, mapping: Mapping[str, DataType] | None = None) -> Column:
    """Spark SQL type name for a column of type labels, by the same mapping as the schema."""
    table = DEFAULT_TYPE_LABELS if mapping is None else mapping
    pairs = []
    for key, dtype in table.items():
        pairs += [F.lit(key), F.lit(dtype.simpleString())]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), label), F.lit("string"))


def numbered(dictionary_df: DataFrame) -> DataFrame:
    """Dictionary rows with ``position`` from 1 in scan order."""
    tagged = dictionary_df.select(
        F.monotonically_increasing_id().alias("_scan_order"), "field_name", "data_type"
    )
    return tagged.select(
        F.row_number().over(_scan_window()).cast("int").alias("position"),
        "field_name",
        "data_type",
    )


def _scan_window():
    from pyspark.sql import Window

    # A dictionary has at most a few hundred rows, so one ordered partition is fine.
    return Window.orderBy("_scan_order")


def read_dictionary(
    dictionary_df: DataFrame, mapping: Mapping[str, DataType] | None = None
) -> Dictionary:
    """Build a :class:`Dictionary` from rows with ``field_name`` and ``data_type``."""
    rows = numbered(dictionary_df).orderBy("position").collect()
    fields = tuple(
        Field(r["position"], r["field_name"], r["data_type"], spark_type_for(r["data_type"], mapping))
        for r in rows
    )
    names = [f.name for f in fields]
    if any(n is None for n in names) or len(set(names)) != len(names):
        raise ValueError("dictionary field names must be present and unique")
    return Dictionary(fields)


def dictionary_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary CSV (header ``Field Name, Data Type, Definition, Notes``)."""
    schema = StructType([StructField(n, StringType(), True) for n in CSV_HEADER])
    df = (
        spark.read.schema(schema)
        .options(header=True, escape='"', multiLine=True)
        .csv(path)
    )
    return df.select(
        F.col("`Field Name`").alias("field_name"),
        F.col("`Data Type`").alias("data_type"),
        F.col("Definition").alias("definition"),
        F.col("Notes").alias("notes"),
    )
