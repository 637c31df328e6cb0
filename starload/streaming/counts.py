"""Running aggregates over the extract stream.

Both aggregations keep their state in the checkpoint location, so a restart
continues from the last committed micro-batch and nothing is counted twice.
No watermark is set: late rows (weeks after their incident) must still count,
so state is kept for every group. It lies in RocksDB on the executors' disks,
as Spark's default store would hold all of it in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.parse import parse_date
from starload.model import INCIDENT_DIMENSIONS
from starload.operators.writing import session_settings

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share one cache of fixed size.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def incident_id_counts(stream: DataFrame) -> DataFrame:
    """Distinct exposure IDs per (incident date, battalion), resends counted once.

    Streaming aggregation has no exact distinct count, so the stream is first
    deduplicated on (date, battalion, id), which keeps one state entry per
    triple, and then counted; a NULL id forms a group row but is not counted.
    """
    keyed = stream.select(
        parse_date(F.col("incident_date")).alias("incident_date"), F.col("battalion"), F.col("id")
    )
    return (
        keyed.dropDuplicates(["incident_date", "battalion", "id"])
        .groupBy("incident_date", "battalion")
        .agg(F.count("id").alias("ids"))
    )


def member_first_seen(stream: DataFrame) -> DataFrame:
    """Per dimension member: the first extract file holding it and how many rows do.

    ``stream`` carries the extract's own column names; the incident date is
    parsed and written ``yyyy-MM-dd``, other members are exact text.
    """
    members = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d.name).alias("dimension"),
                    (parse_date(F.col(d.name)).cast("string") if d.name == "incident_date" else F.col(d.name)).alias("member"),
                )
                for d in INCIDENT_DIMENSIONS
            ]
        )
    )
    pairs = stream.select(F.col("extract_date"), members.alias("m")).select("m.dimension", "m.member", "extract_date")
    return (
        pairs.where(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.min("extract_date").alias("first_extract"), F.count(F.lit(1)).alias("rows"))
    )


def _write_snapshots(agg: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep the full aggregate at ``table_path``, rewritten after each micro-batch."""

    def write(df: DataFrame, _epoch: int) -> None:
        df.write.mode("overwrite").parquet(table_path)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream keeps the settings that it starts with, and a restarted one the store of its checkpoint.
    with session_settings(agg.sparkSession, STATE_SETTINGS):
        return writer.start()


def start_incident_counts(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _write_snapshots(incident_id_counts(stream), table_path, checkpoint, available_now)


def start_member_first_seen(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _write_snapshots(member_first_seen(stream), table_path, checkpoint, available_now)
