"""Row-level quality: which cells of a row failed to parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import ID_FIELD
from starload.operators.typing import failed_cells
from starload.sources.dictionary import Dictionary


def quarantine_rows(rows: DataFrame, dictionary: Dictionary, labels: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one unparseable field, naming the failed fields in field order.

    ``rows`` holds raw text under the dictionary's names plus ``extract_date``;
    ``labels`` are the names to report for the fields (the source names when
    None). POINT EMPTY is valid WKT and is not a failure here. Repeated lines
    stay repeated.
    """
    names = list(labels or dictionary.names)
    failed = failed_cells(rows, dictionary, empty_point_fails=False)
    marks = F.array(*[F.when(failed[f.name], F.lit(n)) for f, n in zip(dictionary.fields, names)])
    listed = F.filter(marks, lambda x: x.isNotNull())
    return (
        rows.select("extract_date", F.col(f"`{ID_FIELD}`").alias("id"), listed.alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
    )
