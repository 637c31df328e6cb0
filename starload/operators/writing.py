"""Writing wide rows, also into one folder per value of a column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Files that a task keeps open at once; rows of further values are sorted first.
OPEN_FILES = 128

METHOD_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM only interprets methods of more bytes than this.
COMPILED_BYTES = 8000

READ_SETTING = "spark.sql.files.maxPartitionBytes"
# Of files that a task reads for wide rows: in memory these take more than ten times as much.
READ_BYTES = 32 * 2**20


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Change settings of the session and put its own back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_wide(rows: DataFrame, path: str) -> None:
    """Write ``rows`` of many columns to a new Parquet folder.

    Spark by default puts all work on a row into one method. With dozens of
    columns that method is too long for the JVM to compile, so here Spark
    splits the work into shorter ones. Tasks read small parts of the input, as
    those that sort whole rows hold all that they read in memory.
    """
    with session_settings(rows.sparkSession, {METHOD_SETTING: COMPILED_BYTES, READ_SETTING: READ_BYTES}):
        rows.write.parquet(path)


def write_partitioned(rows: DataFrame, column: str, path: str, mode: str = "error", format: str = "parquet", **options) -> None:
    """Write ``rows`` under ``path``, with a folder for each value of ``column``.

    Spark by default sorts each task's rows by that column, so wide rows are
    spilled to disk before they are written. Here a task keeps a file open for
    each value instead. Methods are kept short as in :func:`write_wide`.
    """
    with session_settings(rows.sparkSession, {WRITERS_SETTING: OPEN_FILES, METHOD_SETTING: COMPILED_BYTES}):
        rows.write.mode(mode).format(format).options(**options).partitionBy(column).save(path)
