"""starload: load daily CSV extracts into a queryable star schema on Spark.

A data dictionary types each field of the extract, native Spark expressions
parse dates, 12-hour timestamps, numbers and WKT points, typed rows land in a
partitioned landing table, and dimensions plus a fact table with surrogate keys
are built on top. Every step is a DataFrame transformation or a Spark SQL
statement, so it runs unchanged on a laptop or on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
