"""Strict parsers for the extract's text fields, as native Column expressions.

Each parser accepts exactly one textual form and returns NULL for anything
else, so a bad cell never fails a load and never shifts a value. A regular
expression guards the form first; the conversion that follows can then only
fail on out-of-range parts (a 30 February, hour 13), and uses a ``try_``
function that yields NULL for those. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms. \z anchors at the very end, so a trailing newline fails.
INTEGER_FORM = r"^-?[0-9]+\z"
DECIMAL_FORM = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_FORM = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"

# Date pattern of the extract, used once the form is known to match.
DATE_PATTERN = "yyyy/MM/dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """Optional '-' then digits, within the signed 32-bit range; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_FORM), c.try_cast("int"))


def parse_float(c: Column | str) -> Column:
    """Plain decimal text to the nearest 32-bit float; '1,200', '$5', 'n/a' give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_FORM), c.try_cast("float"))


def parse_date(c: Column | str) -> Column:
    """``yyyy/MM/dd`` naming a real calendar day; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_FORM), F.try_to_date(c, DATE_PATTERN))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy/MM/dd hh:mm:ss AM|PM`` to a wall-clock ``timestamp_ntz``.

    Hours run 01 to 12 (12 AM is midnight, 12 PM is noon), minutes and seconds
    00 to 59. The value is assembled from its parts, so no session time zone
    or daylight-saving gap can move it.
    """
    c = _col(c)
    # try_cast even behind the form's guard: Spark may evaluate the hour of any text.
    hour = F.substring(c, 12, 2).try_cast("int") % 12 + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    iso = F.concat(F.translate(F.substring(c, 1, 10), "/", "-"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.substring(c, 14, 6))
    return F.when(c.rlike(TIMESTAMP_FORM), iso.try_cast("timestamp_ntz"))
