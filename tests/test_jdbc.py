"""Rows prepared for a database: points travel as '(x, y)' text and come back."""

from pyspark.sql import functions as F

from starload.functions.points import parse_wkt_point
from starload.sources.jdbc import from_database_rows, point_columns, to_database_rows


def test_points_as_text_and_back(spark):
    df = spark.createDataFrame([("a", "POINT (-122.41 37.78)"), ("b", None), ("c", "POINT (0 0)")], "id string, p string")
    typed = df.select("id", parse_wkt_point(F.col("p")).alias("point_location"))
    assert point_columns(typed.schema) == ["point_location"]
    out = to_database_rows(typed)
    assert dict(out.dtypes)["point_location"] == "string"
    assert [r.point_location for r in out.orderBy("id").collect()] == ["(-122.41, 37.78)", None, "(0.0, 0.0)"]
    back = from_database_rows(out, ["point_location"]).orderBy("id").collect()
    assert [(r.point_location.x, r.point_location.y) if r.point_location else None for r in back] == [(-122.41, 37.78), None, (0.0, 0.0)]
