"""Repeat calls and nearby incidents on made-up rows; landing's typed rows of one day."""

import datetime as dt

from starload import jobs

START = dt.datetime(2024, 1, 1, 23, 30)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_landing_keeps_every_row_and_nulls_what_does_not_parse(spark, tmp_path):
    fields = [("ID", "Text"), ("Incident Date", "Date"), ("Battalion", "Text"), ("Supervisor District", "Text"), ("neighborhood_district", "Text"), ("Units", "Integer"), ("Loss", "Numeric")]
    # Made-up lines, one twice and one with cells that do not parse.
    lines = [("20241101", "1", "2024/01/02", "B1", "1", "N", "3", "1.5"), ("20241101", "1", "2024/01/02", "B1", "1", "N", "3", "1.5"), ("20241101", "2", "2024-01-02", "B1", "1", "N", " 3", "$5"), ("20241102", "3", None, None, None, None, None, None)]
    spark.createDataFrame(fields, "field_name string, data_type string").coalesce(1).write.parquet(str(tmp_path / "field_dictionary.parquet"))
    names = ", ".join(f"{n} string" for n in ["extract_date", *(f.lower().replace(" ", "_") for f, _ in fields)])
    spark.createDataFrame(lines, names).write.parquet(str(tmp_path / "incident_extract.parquet"))
    found = jobs.landing_load(spark, str(tmp_path))
    assert found.columns == [*(n for n, _ in fields), "batch_date"]
    day, typed = dt.date(2024, 11, 1), ("1", dt.date(2024, 1, 2), "B1", "1", "N", 3, 1.5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(*typed, day), (*typed, day), ("2", None, "B1", "1", "N", None, None, day)], key=str)
