"""Dictionary labels, schemas and business names."""

import os

from pyspark.sql.types import DateType, FloatType, IntegerType, StringType, TimestampNTZType

from starload import jobs, tables
from starload.functions.names import normalize_name, normalize_names
from starload.functions.types import spark_type_for
from starload.sources.dictionary import dictionary_from_csv, read_dictionary


def test_labels_match_exactly():
    assert spark_type_for("Text") == StringType()
    assert spark_type_for("Integer") == IntegerType()
    assert spark_type_for("Numeric") == FloatType()
    assert spark_type_for("Date") == DateType()
    assert spark_type_for("Date & Time") == TimestampNTZType()
    for other in ["Coordinates", "integer", "Text ", "Boolean", None]:
        assert spark_type_for(other) == StringType()


def test_names():
    assert normalize_name("Alarm DtTm") == "alarm_dttm"
    assert normalize_name("zipcode") == "zipcode"
    assert normalize_name("Box") == "city_box"
    assert normalize_name("point") == "point_location"
    assert normalize_name("Automatic Extinguishing Sytem Perfomance") == "automatic_extinguishing_sytem_perfomance"


def test_dictionary_from_table(spark, small):
    d = tables.load_dictionary(spark, small)
    assert len(d) == 66
    assert d.fields[0].name == "Incident Number" and d.fields[0].position == 1
    assert d.field("point").is_point
    names = normalize_names(d.names)
    assert len(set(names)) == 66
    schema = jobs.dictionary_schema(spark, small).orderBy("position").collect()
    assert [r.field_name for r in schema] == d.names
    assert all(r.nullable for r in schema)


def test_dictionary_csv_with_quoted_commas(spark, tmp_path):
    path = os.path.join(tmp_path, "dictionary.csv")
    with open(path, "w") as f:
        f.write('Field Name,Data Type,Definition,Notes\n')
        f.write('Incident Number,Text,"Number, as given",\n')
        f.write('Alarm DtTm,Date & Time,"Time of the ""alarm""",x\n')
        f.write('point,Coordinates,,\n')
    d = read_dictionary(dictionary_from_csv(spark, path))
    assert d.names == ["Incident Number", "Alarm DtTm", "point"]
    assert d.fields[1].read_type == TimestampNTZType()


def test_types_query_covers_null_label(spark, odd):
    rows = {r.data_type: (r.spark_type, r.fields) for r in jobs.dictionary_types(spark, odd).collect()}
    assert rows[None][0] == "string"
    assert rows["Coordinates"] == ("string", 1)
