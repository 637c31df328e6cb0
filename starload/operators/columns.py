"""Conforming a table's columns to those of another one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform_to_table(df: DataFrame, target: StructType) -> DataFrame:
    """Order ``df``'s columns as ``target`` by exact name; refuse unknown columns.

    A target column missing from ``df`` becomes a typed NULL; a column of
    ``df`` that the target lacks raises before anything is written.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    extra = [c for c in df.columns if c not in target.names]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")

    # SQL text, as building tables of many columns from Column objects takes longer than writing a small batch.
    def column(name: str, kind) -> str:
        quoted = f"`{name.replace('`', '``')}`"
        value = quoted if name in have else "NULL"
        return f"{value if have.get(name) == kind else f'CAST({value} AS {kind.simpleString()})'} AS {quoted}"

    return df.selectExpr(*[column(f.name, f.dataType) for f in target.fields])
