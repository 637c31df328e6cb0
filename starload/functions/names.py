"""Column names of the business layer, derived from the dictionary's source names.

A name is lower-cased and each space becomes '_', nothing else; then two
names that would be awkward in SQL are renamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalized names that the business layer renames further.
NAME_OVERRIDES: Mapping[str, str] = {"box": "city_box", "point": "point_location"}


def normalize_name(name: str, overrides: Mapping[str, str] = NAME_OVERRIDES) -> str:
    """'Alarm DtTm' -> 'alarm_dttm'; 'Box' -> 'city_box'."""
    base = name.lower().replace(" ", "_")
    return overrides.get(base, base)


def normalize_names(names: Iterable[str], overrides: Mapping[str, str] = NAME_OVERRIDES) -> list[str]:
    """Normalize a list of names and refuse a result with repeated names."""
    out = [normalize_name(n, overrides) for n in names]
    if len(set(out)) != len(out):
        seen: set[str] = set()
        dup = sorted({n for n in out if n in seen or seen.add(n)})
        raise ValueError(f"normalized column names collide: {dup}")
    return out


def normalize_name_col(c: Column | str, overrides: Mapping[str, str] = NAME_OVERRIDES) -> Column:
    """The same rule as :func:`normalize_name`, applied to a column of names."""
    c = F.col(c) if isinstance(c, str) else c
    base = F.replace(F.lower(c), F.lit(" "), F.lit("_"))
    out = base
    for old, new in overrides.items():
        out = F.when(base == old, F.lit(new)).otherwise(out)
    return out
