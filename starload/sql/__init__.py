"""SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file is named for what it computes and reads the input tables
as views under their own names (``incident_extract``, ``field_dictionary``,
``run_requests``, ``prior_members``). Files that read ``current_incidents``
get that relation, itself defined in ``current_incidents.sql``, prepended as
a common table expression. The SQL is written independently of the Spark
code, so comparing the two checks both.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> file name, where the two differ.
_FILES = {
    "check_unique": "repeated_ids_per_file",
    "check_not_null": "null_keys_per_file",
    "parse_date": "parsed_dates",
    "parse_timestamp": "parsed_timestamps",
    "parse_integers": "parsed_integers",
    "parse_numeric": "parsed_money",
    "parse_wkt_point": "parsed_points",
    "format_point": "point_literals",
    "point_from_literal": "point_literals_read_back",
}

_SKIP = {"current_incidents"}


def read_sql(name: str) -> str:
    """The SQL text of one file, with ``current_incidents`` prepended when it is used."""
    text = (_HERE / f"{name}.sql").read_text()
    if "current_incidents" in text and name not in _SKIP:
        base = (_HERE / "current_incidents.sql").read_text().strip().rstrip(";")
        text = f"WITH current_incidents AS (\n{base}\n)\n{text}"
    return text.strip().rstrip(";")


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job whose result it states."""
    files = {p.stem for p in _HERE.glob("*.sql")} - _SKIP
    by_file = {v: k for k, v in _FILES.items()}
    return {by_file.get(f, f): read_sql(f) for f in sorted(files)}
