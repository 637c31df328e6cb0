"""Streaming aggregates survive a restart and equal the batch answer."""

import os

from starload.streaming.counts import start_incident_counts, start_member_first_seen
from starload.streaming.ingest import read_extract_stream
from pyspark.sql.types import StringType, StructField, StructType

SCHEMA = StructType([StructField(n, StringType(), True) for n in
                     ["extract_date", "id", "incident_date", "battalion", "supervisor_district", "neighborhood_district"]])

# Made-up lines: a resend, a late row and NULL keys.
DAYS = {
    "20241101": [("1", "2024/10/01", "B01", "1", "North"), ("2", "2024/10/01", "B01", None, "North"), (None, "2024/10/01", "B02", "2", None)],
    "20241102": [("1", "2024/10/01", "B01", "1", "North"), ("3", "2024/09/01", "b01", "3", "South")],
    "20241103": [("4", "bad", None, "1", "North"), ("3", "2024/09/01", "b01", "3", "South")],
}


def _drop_day(spark, folder, day):
    rows = [(day, *r) for r in DAYS[day]]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_counts_resume_without_double_counting(spark, tmp_path):
    src, ckpt, out = (os.path.join(tmp_path, n) for n in ["src", "ckpt", "out"])
    ckpt2, out2 = os.path.join(tmp_path, "ckpt2"), os.path.join(tmp_path, "out2")
    _drop_day(spark, src, "20241101")
    start_incident_counts(read_extract_stream(spark, src, SCHEMA), out, ckpt).awaitTermination()
    start_member_first_seen(read_extract_stream(spark, src, SCHEMA), out2, ckpt2).awaitTermination()
    for day in ["20241102", "20241103"]:
        _drop_day(spark, src, day)
        start_incident_counts(read_extract_stream(spark, src, SCHEMA), out, ckpt).awaitTermination()
        start_member_first_seen(read_extract_stream(spark, src, SCHEMA), out2, ckpt2).awaitTermination()
    got = {(str(r.incident_date), r.battalion): r.ids for r in spark.read.parquet(out).collect()}
    assert got == {("2024-10-01", "B01"): 2, ("2024-10-01", "B02"): 0, ("2024-09-01", "b01"): 1, ("None", None): 1}
    first = {(r.dimension, r.member): (r.first_extract, r.rows) for r in spark.read.parquet(out2).collect()}
    assert first[("battalion", "b01")] == ("20241102", 2)
    assert first[("incident_date", "2024-09-01")] == ("20241102", 2)
    assert first[("supervisor_district", "1")] == ("20241101", 3)
    assert ("incident_date", None) not in first


def test_state_of_counts_lies_on_disk(spark, tmp_path):
    src, out, ckpt = (os.path.join(tmp_path, n) for n in ["src", "out", "ckpt"])
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    _drop_day(spark, src, "20241101")
    query = start_incident_counts(read_extract_stream(spark, src, SCHEMA), out, ckpt)
    query.awaitTermination()
    states = query.lastProgress["stateOperators"]
    assert len(states) == 2 and all("rocksdbSstFileSize" in s["customMetrics"] for s in states)
    assert spark.conf.get(name) == before


def test_ingest_resumes_after_a_stop(spark, tmp_path):
    from pyspark.sql.utils import StreamingQueryException

    from starload.plans.warehouse import Warehouse
    from starload.sources.dictionary import read_dictionary
    from starload.streaming.ingest import extract_file_schema, load_micro_batch, start_extract_ingest

    fields = [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"), ("Supervisor District", "Text"),
              ("neighborhood_district", "Text")]
    d = read_dictionary(spark.createDataFrame(fields, "field_name string, data_type string"))
    names = ["id", "incident_date", "battalion", "supervisor_district", "neighborhood_district"]
    wh = Warehouse.isolated(spark, d).setup()
    src, ckpt = os.path.join(tmp_path, "src"), os.path.join(tmp_path, "ckpt")
    schema = extract_file_schema(names)
    for day in ["20241101", "20241102"]:
        _drop_day(spark, src, day)
    calls = {"n": 0}

    def stop_in_second_batch(batch, epoch):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped on purpose")
        load_micro_batch(wh, batch, src)

    from starload.streaming.ingest import read_extract_stream

    first = (read_extract_stream(spark, src, schema, files_per_trigger=1).writeStream.foreachBatch(stop_in_second_batch)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    try:
        first.awaitTermination()
    except StreamingQueryException:
        pass
    _drop_day(spark, src, "20241103")
    start_extract_ingest(spark, wh, src, names, ckpt).awaitTermination()
    counts = {str(r.batch_date): (r.landing_rows, r.fact_rows) for r in wh.batch_counts().collect()}
    assert counts == {"2024-11-01": (3, 3), "2024-11-02": (2, 2), "2024-11-03": (2, 2)}
    battalions = sorted(r.battalion for r in spark.table(wh.dim(wh.dimensions[1])).collect())
    assert battalions == ["B01", "B02", "b01"]


def test_a_day_in_several_files_is_loaded_whole(spark, tmp_path):
    from starload.plans.warehouse import Warehouse
    from starload.sources.dictionary import read_dictionary
    from starload.streaming.ingest import start_extract_ingest

    fields = [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"), ("Supervisor District", "Text"),
              ("neighborhood_district", "Text")]
    d = read_dictionary(spark.createDataFrame(fields, "field_name string, data_type string"))
    names = ["id", "incident_date", "battalion", "supervisor_district", "neighborhood_district"]
    wh = Warehouse.isolated(spark, d).setup()
    src, ckpt = os.path.join(tmp_path, "src"), os.path.join(tmp_path, "ckpt")
    _drop_day(spark, src, "20241101")
    _drop_day(spark, src, "20241101")
    start_extract_ingest(spark, wh, src, names, ckpt, files_per_trigger=1).awaitTermination()
    # The third file of the day arrives after a restart, with another day.
    _drop_day(spark, src, "20241101")
    _drop_day(spark, src, "20241102")
    start_extract_ingest(spark, wh, src, names, ckpt).awaitTermination()
    counts = {str(r.batch_date): (r.landing_rows, r.fact_rows) for r in wh.batch_counts().collect()}
    assert counts == {"2024-11-01": (9, 9), "2024-11-02": (2, 2)}
    keys = [r[0] for r in spark.table(wh.fact).select("_table_id").collect()]
    assert len(set(keys)) == 11
