"""Rows compared as wholes: what counts as equal, and what is shuffled for it."""

from pyspark.sql import functions as F

from starload.operators.profile import field_changes, repeated_lines, snapshot_classes, text_digest, version_summary


def test_digests_tell_null_empty_and_moved_text_apart(spark):
    rows = [("a", "b"), ("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), (None, None), ("", ""), ("a,b", "c"), ("a", "b,c"), ('a"', "b"), ("a", '"b')]
    found = spark.createDataFrame(rows, "x string, y string").select(text_digest(["x", "y"]).alias("d"))
    assert found.distinct().count() == len(set(rows))
    assert found.where(F.octet_length("d") == 32).count() == len(rows)


def test_whole_rows_are_not_shuffled_to_compare_them(spark):
    lines = spark.createDataFrame([("1", "long text", "20241101")], "id string, wide string, file string")
    fields = ["id", "wide"]
    for df in (repeated_lines(lines, "file"), version_summary(lines, "id", fields, "file", F.lit(1)), snapshot_classes(lines, "id", fields, "file")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("wide" in line for line in exchanges)


def test_keys_of_one_snapshot_leave_before_whole_rows_are_compared(spark):
    lines = spark.createDataFrame([("1", "long text", "20241101")], "id string, wide string, file string")
    plan = field_changes(lines, "id", ["wide"], "file")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [_k" in plan and "LeftSemi" in plan and "SortMergeJoin" not in plan
