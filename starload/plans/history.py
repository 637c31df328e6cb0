"""What the records said at any earlier day: versions of each exposure and their effect on totals.

Both jobs read all extracts once. Rows are first reduced to one per exposure
and extract with a partial aggregate, so a record repeated many times in a
file is no hot key; what is left per exposure is at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.model import ID_FIELD, VERSION_FIELD
from starload.sources.extract import BATCH_DATE

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def _by_id():
    return Window.partitionBy(ID_FIELD).orderBy(BATCH_DATE)


def _batch_key():
    """A batch's date as a number that is never NULL, so that joins by it also find rows without a date."""
    return F.coalesce(F.unix_date(BATCH_DATE), F.lit(-(2**31))).alias("_batch")


def _newest_per_batch(rows: DataFrame) -> DataFrame:
    """The newest row of each exposure ID in each batch, as ``_row`` beside ``_id`` and ``_batch``."""
    version = F.col(VERSION_FIELD)
    return rows.where(F.col(ID_FIELD).isNotNull()).groupBy(F.col(ID_FIELD).alias("_id"), _batch_key()).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), F.struct(version.isNotNull(), version)).alias("_row")
    )


def _newest_before():
    """The newest version of an exposure in all batches before the row's."""
    return F.max(VERSION_FIELD).over(_by_id().rowsBetween(Window.unboundedPreceding, -1))


def exposure_versions(rows: DataFrame) -> DataFrame:
    """Every version of each exposure's record, all its fields, with the days it was valid.

    ``rows`` are typed extract rows with ``batch_date``. A version starts with
    the first batch that holds the ID and with each later one that brings a
    newer ``data_as_of`` than all before. It is valid from ``valid_from`` until
    the day before ``valid_to``, which is NULL for the latest one.

    IDs, dates and versions alone tell when versions start, so whole rows are
    shuffled only once.
    """
    version, before = F.col(VERSION_FIELD), F.col("_before")
    newest = rows.where(F.col(ID_FIELD).isNotNull()).groupBy(ID_FIELD, BATCH_DATE).agg(F.max(VERSION_FIELD).alias(VERSION_FIELD))
    starts = (F.col("_nth") == 1) | (version.isNotNull() & (before.isNull() | (version > before)))
    versions = newest.select("*", _newest_before().alias("_before"), F.row_number().over(_by_id()).alias("_nth")).where(starts)
    periods = versions.select(F.col(ID_FIELD).alias("_id"), _batch_key(), F.lead(BATCH_DATE).over(_by_id()).alias(VALID_TO))
    return _newest_per_batch(rows).join(periods, ["_id", "_batch"]).select("_row.*", VALID_TO).withColumnRenamed(BATCH_DATE, VALID_FROM)


def loss_by_extract(rows: DataFrame) -> DataFrame:
    """Exposures and losses of each incident month as they stood after each extract.

    Every change of an exposure's current row is booked in a ledger: the old
    row is taken out of its month and the new one put in. The ledger has one
    row per month and extract that changed it; running sums over it give the
    state after each, which stands for all extracts until the next change.
    """
    losses = {"property_loss": "Estimated Property Loss", "contents_loss": "Estimated Contents Loss"}
    values = [F.date_format("Incident Date", "yyyy-MM").alias("month"), *[F.col(f"`{c}`").cast("double").alias(n) for n, c in losses.items()]]
    version, before = F.col(VERSION_FIELD), F.col("_before")
    # Of equal versions, the later batch's row counts.
    newest = _newest_per_batch(rows).select("_row.*").select("*", _newest_before().alias("_before"))
    current = newest.where(before.isNull() | (version >= before))
    state = current.select(ID_FIELD, BATCH_DATE, F.struct(F.lit(1).alias("sign"), *values).alias("new"))
    old = F.lag("new").over(_by_id())
    booked = state.select(BATCH_DATE, "new", old.alias("old")).select(BATCH_DATE, F.explode(F.array("new", F.when(F.col("old").isNotNull(), F.col("old").withField("sign", F.lit(-1))))).alias("e"))
    booked = booked.where("e is not null").select(BATCH_DATE, "e.*")
    sums = [F.sum("sign").alias("exposures")]
    for n in losses:
        sums += [F.coalesce(F.sum(F.col("sign") * F.col(n)), F.lit(0.0)).alias(n), F.sum(F.when(F.col(n).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{n}_rows")]
    ledger = booked.groupBy("month", BATCH_DATE).agg(*sums)

    by_month = Window.partitionBy("month").orderBy(BATCH_DATE)
    running = [F.sum(c).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ledger.columns[2:]]
    dates = rows.select(F.col(BATCH_DATE).alias("as_of")).distinct()
    states = ledger.select("month", BATCH_DATE, F.lead(BATCH_DATE).over(by_month).alias("next"), *running)
    last = F.broadcast(dates.agg(F.max("as_of").alias("last")))
    days = F.sequence(F.col(BATCH_DATE), F.coalesce(F.date_sub("next", 1), "last"))
    states = states.join(last, F.col(BATCH_DATE) <= F.col("last")).select("*", F.explode(days).alias("as_of"))
    total = lambda n: F.when(F.col(f"{n}_rows") > 0, F.col(n)).alias(n)
    return states.where("exposures > 0").join(dates, "as_of", "left_semi").select("as_of", "month", F.col("exposures").cast("long").alias("exposures"), *map(total, losses))
