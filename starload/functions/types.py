"""Map the data dictionary's type labels to Spark types.

Matching is exact and case-sensitive: 'integer' or 'Text ' are not labels and
fall back to string, like any unknown label or a missing one. Coordinates are
read as text here; the point parser turns them into a struct afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# The dictionary's type labels and the Spark type each is read as.
DEFAULT_TYPE_LABELS: Mapping[str, DataType] = {
    "Text": StringType(),
    "Integer": IntegerType(),
    "Numeric": FloatType(),
    "Date": DateType(),
    "Date & Time": TimestampNTZType(),
}

# Label of the one field type that is converted after reading.
COORDINATES_LABEL = "Coordinates"


def spark_type_for(label: str | None, mapping: Mapping[str, DataType] | None = None) -> DataType:
    """Return the Spark type for a dictionary label; unknown or NULL labels give string."""
    table = DEFAULT_TYPE_LABELS if mapping is None else mapping
    if label is None:
        return StringType()
    return table.get(label, StringType())
