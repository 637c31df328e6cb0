"""Alarms of an extract stream, kept for finding bursts.

The stream writes each row's neighbourhood, incident and alarm time to a
table and keeps no state, however late rows arrive. The sink's own log makes
every micro-batch count once, also after a stop. Bursts are read from the
table at any time with :func:`starload.plans.bursts.alarm_bursts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.parse import parse_timestamp


def start_alarm_log(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the alarms of ``stream`` (the extract's own column names) to the table at ``table_path``."""
    alarms = stream.select("neighborhood_district", "incident_number", parse_timestamp(F.col("alarm_dttm")).alias("alarm_dttm")).dropna()
    writer = alarms.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
