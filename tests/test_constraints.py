"""Key checks return exactly the violating values."""

from starload.operators.constraints import check_foreign_keys, check_not_null, check_unique


def test_planted_violations(spark):
    dim = spark.createDataFrame([(1, "B01"), (2, "B01"), (3, None)], "_table_id long, battalion string")
    fact = spark.createDataFrame([(1,), (9,), (None,), (9,)], "battalion_id long")
    assert [(r.battalion, r.occurrences) for r in check_unique(dim, ["battalion"]).collect()] == [("B01", 2)]
    assert check_unique(dim, ["_table_id"]).count() == 0
    nulls = check_not_null(dim, ["battalion", "_table_id"]).collect()
    assert [(r.null_battalion, r.null__table_id) for r in nulls] == [(1, 0)]
    missing = check_foreign_keys(fact, "battalion_id", dim, "_table_id", "battalion").collect()
    assert [(r.dimension, r.missing_id, r.fact_rows) for r in missing] == [("battalion", 9, 2)]


def test_not_null_per_group(spark):
    df = spark.createDataFrame([("f1", None, "x"), ("f1", "n", None), ("f2", "n", "i")], "extract_date string, incident_number string, id string")
    got = check_not_null(df, ["incident_number", "id"], by=["extract_date"]).collect()
    assert [(r.extract_date, r.null_incident_number, r.null_id) for r in got] == [("f1", 1, 1)]
