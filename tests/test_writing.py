"""Writing into one folder per value."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from starload import jobs
from starload.operators.writing import (
    COMPILED_BYTES,
    METHOD_SETTING,
    OPEN_FILES,
    WRITERS_SETTING,
    write_partitioned,
    write_wide,
)


def test_all_rows_arrive_and_the_setting_is_put_back(spark, tmp_path):
    # More values than files that a task keeps open.
    rows, before = spark.range(0, 5 * OPEN_FILES, 1, 1).selectExpr("id", f"id % {2 * OPEN_FILES} as day"), spark.conf.get(WRITERS_SETTING)
    write_partitioned(rows, "day", str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception, match="already exists"):
        write_partitioned(rows, "day", str(tmp_path / "out"))
    assert spark.conf.get(WRITERS_SETTING) == before


def test_batches_are_written_by_methods_that_the_jvm_compiles(spark, small, monkeypatch):
    wh, _ = jobs._warehouse(spark, small)
    before, seen, write = spark.conf.get(METHOD_SETTING), [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        seen.append(int(spark.conf.get(METHOD_SETTING)))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    wh.replace_batch("landing", "fire_incidents", spark.createDataFrame([("1",)], "ID string"), dt.date(2024, 1, 1))
    assert seen == [COMPILED_BYTES] and spark.conf.get(METHOD_SETTING) == before


def test_tasks_that_sort_wide_rows_read_small_parts(spark, tmp_path):
    # Two files of 20 MB, which one task would otherwise read.
    texts = spark.range(0, 40_000, 1, 2).selectExpr("id", "repeat(uuid(), 28) as text")
    texts.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(str(tmp_path / "in"))
    name, least = "spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name)
    spark.conf.set(least, "1")
    try:
        write_wide(spark.read.parquet(str(tmp_path / "in")).sortWithinPartitions("text"), str(tmp_path / "out"))
    finally:
        spark.conf.unset(least)
    assert len(list((tmp_path / "out").glob("part-*"))) == 2 and spark.conf.get(name) == before
