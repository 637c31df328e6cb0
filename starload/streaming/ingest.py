"""Load extract files into the warehouse as they arrive.

The stream reads the landing folder of extract files (Parquet with an
``extract_date`` column, or partitioned by it). A micro-batch says which
extract dates have new files; those dates are then loaded whole from the
folder, so a day may arrive in any number of files. Progress lives in the
checkpoint location: after a stop, the query resumes with the first file it
has not committed. A micro-batch replayed after a failure is harmless, because
a load replaces its own landing and fact partitions and adds only members that
are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starload.plans.warehouse import Warehouse
from starload.sources.extract import EXTRACT_DATE, read_extract_table


def extract_file_schema(field_names: list[str]) -> StructType:
    """Schema of extract files as stored: ``extract_date`` then every field as text."""
    return StructType(
        [StructField(EXTRACT_DATE, StringType(), True)] + [StructField(n, StringType(), True) for n in field_names]
    )


def read_extract_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of extract rows from Parquet files appearing under ``source``; by default a micro-batch takes all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def load_micro_batch(warehouse: Warehouse, batch: DataFrame, source: str) -> None:
    """Load every extract date that has rows in the micro-batch, with all its files under ``source``."""
    # One row per extract date.
    dates = sorted(r[0] for r in batch.select(EXTRACT_DATE).where(F.col(EXTRACT_DATE).isNotNull()).distinct().collect())
    if dates:
        # Read and written in the warehouse's own session, which keeps its tables' file lists up to date.
        arrived = warehouse.spark.read.schema(batch.schema).parquet(source)
        warehouse.load_batches(read_extract_table(arrived, warehouse.dictionary), dates)


def start_extract_ingest(
    spark: SparkSession,
    warehouse: Warehouse,
    source: str,
    field_names: list[str],
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what is there and stops."""
    stream = read_extract_stream(spark, source, extract_file_schema(field_names), files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, _epoch: load_micro_batch(warehouse, df, source)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_batches(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per batch in landing: landing and fact rows."""
    return warehouse.batch_counts()


__all__ = [
    "extract_file_schema",
    "ingested_batches",
    "load_micro_batch",
    "read_extract_stream",
    "start_extract_ingest",
]
