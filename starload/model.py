"""The fire-incident star: which source fields become dimensions, and table names.

Operators elsewhere are generic over any dictionary; this module is the one
configuration that names the incident extract's dimensions and tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension built from one source field.

    ``source`` is the field's dictionary name, ``table`` the dimension table,
    ``member`` its natural-key column, ``foreign_key`` the fact column that
    replaces the field, and ``name`` the short name the dimension goes by.
    """

    name: str
    source: str
    table: str
    member: str
    foreign_key: str


# The four dimensions of the incident star, in the order they are built.
INCIDENT_DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("incident_date", "Incident Date", "dim_incident_dates", "incident_date", "incident_date_id"),
    DimensionSpec("battalion", "Battalion", "dim_battalions", "battalion", "battalion_id"),
    DimensionSpec(
        "supervisor_district",
        "Supervisor District",
        "dim_supervisor_districts",
        "supervisor_district",
        "supervisor_district_id",
    ),
    DimensionSpec(
        "neighborhood_district",
        "neighborhood_district",
        "dim_neighborhood_districts",
        "neighborhood_district",
        "neighborhood_district_id",
    ),
)

LANDING_LAYER = "landing"
BUSINESS_LAYER = "business"
LANDING_TABLE = "fire_incidents"
FACT_TABLE = "fact_fire_incidents"

# Surrogate key column of dimensions and fact.
TABLE_ID = "_table_id"
# Exposure identifier and record version of the extract.
ID_FIELD = "ID"
VERSION_FIELD = "data_as_of"


def dimension(name: str) -> DimensionSpec:
    for d in INCIDENT_DIMENSIONS:
        if d.name == name:
            return d
    raise KeyError(f"unknown dimension {name!r}")
