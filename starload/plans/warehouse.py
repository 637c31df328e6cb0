"""The warehouse: a landing layer and a star-schema business layer as Spark tables.

Both layers are databases in the session catalog, their tables Parquet.
Landing and fact are partitioned by ``batch_date``, so a daily load replaces
exactly its own partition (a rerun never doubles a batch) and queries on one
batch read one partition. A dimension once given a key never changes it.

Every write goes to a new folder, and a snapshot names the folders that make
up the tables (:mod:`starload.plans.snapshots`). Saving one switches all
tables of a step together; a step that stops before that changes nothing. A
daily load takes three steps: the landing partition, new dimension members,
then the fact partition. Each reads only what earlier steps saved and is safe
to repeat, so a load that stops anywhere is finished by running it again. One
writer at a time is assumed, as with any batch schedule.

The catalog's tables point at the folders of the current snapshot. A catalog
that forgets them between sessions is filled again from the snapshot
(:meth:`Warehouse.attach`). Replaced and dropped data stay on disk, outside
every table, until the folder's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from starload.model import (
    BUSINESS_LAYER,
    FACT_TABLE,
    ID_FIELD,
    INCIDENT_DIMENSIONS,
    LANDING_LAYER,
    LANDING_TABLE,
    TABLE_ID,
    DimensionSpec,
)
from starload.operators.columns import conform_to_table
from starload.operators.compare import row_differences
from starload.operators.keys import with_row_index
from starload.operators.typing import type_fields
from starload.operators.writing import write_partitioned, write_wide
from starload.plans.history import VALID_FROM, VALID_TO, exposure_versions
from starload.plans.snapshots import Folders, Snapshots
from starload.sources.dictionary import Dictionary
from starload.sources.extract import BATCH_DATE, EXTRACT_DATE, batch_date_of, dated_batch

QUARANTINE_TABLE = "fire_incidents_quarantine"
CURRENT_TABLE = "current_fire_incidents"
HISTORY_TABLE = "fire_incidents_history"

# Dimensions of up to so many members are kept on the driver between loads; larger ones stay Spark tables.
SMALL_DIMENSION = 10_000

# A fact key holds, from the highest bits down: the batch's days since 1970-01-01, the task that
# numbered the row, and the row's place in it. Keys are unique across batches with no lookup of
# earlier ones, and later batches sort above earlier ones.
TASK_BITS, PLACE_BITS = 18, 30


def fact_key(batch_date: Column) -> Column:
    """A key for each row of a batch; fails the query where a task or its rows outgrow their bits."""
    days = F.datediff(batch_date, F.lit(dt.date(1970, 1, 1))).cast("long")
    row = F.monotonically_increasing_id()
    task, place = F.shiftright(row, 33), row.bitwiseAND(F.lit(2**33 - 1))
    fits = (task < 2**TASK_BITS) & (place < 2**PLACE_BITS)
    key = F.shiftleft(days, TASK_BITS + PLACE_BITS) + F.shiftleft(task, PLACE_BITS) + place
    return F.when(fits, key).otherwise(F.raise_error(F.lit("too many rows in a task for a fact key")).cast("long"))


class IntegrityError(RuntimeError):
    """A key or reference check found violations; nothing further was written."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def shared_location(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    loc = spark.conf.get("spark.checkpoint.dir", None)
    if loc:
        return loc
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``checkpoint()`` writes to, as the session names it.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context);
    only when the session names none does it fall back to ``_checkpoints``
    inside the catalog's warehouse location, which a cluster keeps on shared
    storage.
    """
    ctx = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx.isDefined():
        return ctx.get()
    folder = shared_location(spark)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class Warehouse:
    """Landing and business layers for one dictionary and star configuration.

    ``databases`` maps the logical layers ``landing`` and ``business`` to
    catalog database names; ``location`` is the shared folder for their data
    (one under the catalog's warehouse folder when None).
    """

    def __init__(
        self,
        spark: SparkSession,
        dictionary: Dictionary,
        location: str | None = None,
        databases: dict[str, str] | None = None,
        dimensions: Sequence[DimensionSpec] = INCIDENT_DIMENSIONS,
    ):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.dictionary = dictionary
        self.databases = {LANDING_LAYER: LANDING_LAYER, BUSINESS_LAYER: BUSINESS_LAYER, **(databases or {})}
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.location = (location or f"{base}/starload-{'-'.join(self.databases.values())}").rstrip("/")
        self.snapshots = Snapshots(spark, self.location)
        # Members of small dimensions by the folder they lie in.
        self._small: dict[str, dict[object, int]] = {}
        self.dimensions = tuple(dimensions)
        sources = {d.source for d in self.dimensions}
        missing = sources - set(dictionary.names)
        if missing:
            raise ValueError(f"dimension sources not in the dictionary: {sorted(missing)}")

    @classmethod
    def isolated(cls, spark: SparkSession, dictionary: Dictionary, **kwargs) -> "Warehouse":
        """A warehouse under fresh database names in the shared checkpoint folder.

        Used by jobs that build a warehouse of their own, so concurrent or
        successive jobs in one session never touch each other's tables.
        """
        token = uuid.uuid4().hex[:12]
        root = shared_location(spark)
        location = f"{root.rstrip('/')}/starload-{token}" if root else None
        dbs = {LANDING_LAYER: f"{LANDING_LAYER}_{token}", BUSINESS_LAYER: f"{BUSINESS_LAYER}_{token}"}
        return cls(spark, dictionary, location=location, databases=dbs, **kwargs)

    # Names and schemas ---------------------------------------------------------

    def table_name(self, layer: str, table: str) -> str:
        return f"{_q(self.databases[layer])}.{_q(table)}"

    @property
    def landing(self) -> str:
        return self.table_name(LANDING_LAYER, LANDING_TABLE)

    @property
    def fact(self) -> str:
        return self.table_name(BUSINESS_LAYER, FACT_TABLE)

    @property
    def quarantine(self) -> str:
        return self.table_name(LANDING_LAYER, QUARANTINE_TABLE)

    @property
    def current(self) -> str:
        """Typed rows as landing stores them, one current row per exposure ID."""
        return self.table_name(LANDING_LAYER, CURRENT_TABLE)

    @property
    def history(self) -> str:
        """Every version of each exposure's record with the days it was valid."""
        return self.table_name(LANDING_LAYER, HISTORY_TABLE)

    def dim(self, spec: DimensionSpec) -> str:
        return self.table_name(BUSINESS_LAYER, spec.table)

    def logical_tables(self) -> list[tuple[str, str, str]]:
        """(layer, table, catalog name) of the six star tables, landing first."""
        out = [(LANDING_LAYER, LANDING_TABLE, self.landing)]
        out += [(BUSINESS_LAYER, d.table, self.dim(d)) for d in self.dimensions]
        out.append((BUSINESS_LAYER, FACT_TABLE, self.fact))
        return out

    def landing_schema(self) -> StructType:
        return StructType(self.dictionary.landing_schema().fields + [StructField(BATCH_DATE, DateType(), True)])

    def dimension_schema(self, spec: DimensionSpec) -> StructType:
        member_type = self.dictionary.field(spec.source).landing_type
        return StructType([StructField(TABLE_ID, LongType(), True), StructField(spec.member, member_type, True)])

    def fact_schema(self) -> StructType:
        by_source = {d.source: d for d in self.dimensions}
        fields = [StructField(TABLE_ID, LongType(), True)]
        for f, name in zip(self.dictionary.fields, self.dictionary.business_names()):
            if f.name in by_source:
                fields.append(StructField(by_source[f.name].foreign_key, LongType(), True))
            else:
                fields.append(StructField(name, f.landing_type, True))
        fields.append(StructField(BATCH_DATE, DateType(), True))
        return StructType(fields)

    def history_schema(self) -> StructType:
        dates = [StructField(VALID_FROM, DateType(), True), StructField(VALID_TO, DateType(), True)]
        return StructType(self.dictionary.landing_schema().fields + dates)

    def quarantine_schema(self) -> StructType:
        return StructType(
            [
                StructField("extract_date", StringType(), True),
                StructField("id", StringType(), True),
                StructField("bad_fields", ArrayType(StringType()), True),
                StructField(BATCH_DATE, DateType(), True),
            ]
        )

    # Setup -----------------------------------------------------------------------

    def _tables(self) -> dict[str, tuple[str, StructType, bool]]:
        """Per table, by its name in snapshots: catalog name, schema, and whether it has batches."""
        star = {f"{BUSINESS_LAYER}.{d.table}": (self.dim(d), self.dimension_schema(d), False) for d in self.dimensions}
        return {
            f"{LANDING_LAYER}.{LANDING_TABLE}": (self.landing, self.landing_schema(), True),
            f"{LANDING_LAYER}.{QUARANTINE_TABLE}": (self.quarantine, self.quarantine_schema(), True),
            f"{LANDING_LAYER}.{CURRENT_TABLE}": (self.current, self.landing_schema(), False),
            f"{LANDING_LAYER}.{HISTORY_TABLE}": (self.history, self.history_schema(), False),
            **star,
            f"{BUSINESS_LAYER}.{FACT_TABLE}": (self.fact, self.fact_schema(), True),
        }

    def attach(self) -> "Warehouse":
        """Make the catalog's tables what the current snapshot says, creating those it lacks; no data is touched."""
        folders = self.snapshots.read()
        for db in self.databases.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}")
        for key, (name, schema, batched) in self._tables().items():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            part = f" PARTITIONED BY ({_q(BATCH_DATE)})" if batched else ""
            where = f"{self.location}/{key.replace('.', '/')}/empty"
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{part} LOCATION '{where}'")
            self._point(key, {}, folders.get(key, {}))
        return self

    def setup(self) -> "Warehouse":
        """Drop both layers with their data and create the empty tables."""
        self.snapshots.save({})
        for db in self.databases.values():
            self.spark.sql(f"DROP DATABASE IF EXISTS {_q(db)} CASCADE")
        return self.attach()

    def _point(self, key: str, before: dict[str, str], after: dict[str, str]) -> None:
        """Lead a table of the catalog from its folders before to those after."""
        name, _, batched = self._tables()[key]
        if not batched:
            if before != after:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{after.get('') or self.location + '/' + key.replace('.', '/') + '/empty'}'")
            return
        part = lambda day: f"PARTITION ({_q(BATCH_DATE)} = DATE'{day}')"
        for day in sorted(before.keys() & after.keys()):
            if before[day] != after[day]:
                self.spark.sql(f"ALTER TABLE {name} {part(day)} SET LOCATION '{after[day]}'")
        if gone := sorted(before.keys() - after.keys()):
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(part, gone))}")
        if new := sorted(after.keys() - before.keys()):
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{part(day)} LOCATION '{after[day]}'" for day in new))

    def _switch(self, changes: dict[str, dict[str, str | None]], emptied: Sequence[str] = ()) -> None:
        """Save a snapshot in which the named batches (or whole tables, under "") lie in new folders, or nowhere (None).

        Tables in ``emptied`` lose all that they had before.
        """
        before = self.snapshots.read()
        after: Folders = {k: dict(v) for k, v in before.items() if k not in emptied}
        for key, folders in changes.items():
            kept = {**after.get(key, {}), **folders}
            after[key] = {day: folder for day, folder in kept.items() if folder is not None}
        self.snapshots.save(after)
        for key in {*changes, *emptied}:
            self._point(key, before.get(key, {}), after.get(key, {}))

    def table_columns(self) -> DataFrame:
        """One row per column of the six tables: layer, table, position, name, type."""
        rows = []
        for layer, table, name in self.logical_tables():
            for i, f in enumerate(self.spark.table(name).schema.fields, start=1):
                rows.append((layer, table, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, position int, column_name string, data_type string"
        )

    def table_sizes(self) -> DataFrame:
        """Row count of each of the six tables, named with their layer."""
        parts = [
            self.spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(f"{layer}.{table}").alias("table_name"), "rows"
            )
            for layer, table, name in self.logical_tables()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def batch_counts(self) -> DataFrame:
        """Per batch in landing: landing rows and fact rows."""
        landing = self.spark.table(self.landing).groupBy(BATCH_DATE).agg(F.count(F.lit(1)).alias("landing_rows"))
        fact = self.spark.table(self.fact).groupBy(BATCH_DATE).agg(F.count(F.lit(1)).alias("fact_rows"))
        return landing.join(fact, BATCH_DATE, "left").select(
            BATCH_DATE, "landing_rows", F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows")
        )

    # Writes ---------------------------------------------------------------------

    def _write(self, key: str, rows: DataFrame, batch: dt.date | None = None, sort_by: str | None = None) -> dict[str, str]:
        """Write rows of a table to a new folder, which no table holds until a snapshot names it.

        They are one batch, or those of the batches on each row, or (for a
        table without batches) the whole table. ``sort_by`` orders rows within
        each file, so that filters on that column can skip parts of it.
        """
        _, schema, batched = self._tables()[key]
        folder = f"{self.location}/{key.replace('.', '/')}/{uuid.uuid4().hex}"
        if batch is not None:
            rows = conform_to_table(rows.drop(BATCH_DATE), StructType([f for f in schema.fields if f.name != BATCH_DATE]))
            folder = f"{folder}/{BATCH_DATE}={batch.isoformat()}"
            write_wide(rows.sortWithinPartitions(sort_by) if sort_by else rows, folder)
            return {batch.isoformat(): folder}
        rows = conform_to_table(rows, schema)
        if not batched:
            write_wide(rows, folder)
            return {"": folder}
        write_partitioned(rows, BATCH_DATE, folder)
        mark = f"{BATCH_DATE}="
        return {n.removeprefix(mark): f"{folder}/{n}" for n in self.snapshots.names(folder) if n.startswith(mark)}

    def replace_batch(self, layer: str, table: str, rows: DataFrame, batch: dt.date) -> None:
        """Replace one batch of a table with ``rows`` (which may be none)."""
        key = f"{layer}.{table}"
        self._switch({key: self._write(key, rows, batch)})

    def land(self, batch_rows: DataFrame, batch: dt.date, lenient_points: bool = False, typed: bool = False) -> None:
        """Replace one landing partition with a day's rows (fields under source names).

        Rows are typed here unless ``typed`` says they already are.
        """
        rows = batch_rows if typed else type_fields(batch_rows, self.dictionary, lenient_points=lenient_points)
        self.replace_batch(LANDING_LAYER, LANDING_TABLE, rows, batch)

    def land_all(self, rows: DataFrame, lenient_points: bool = False) -> None:
        """Land the rows of many batches at once, each replacing its partition (``batch_date`` on each row)."""
        key = f"{LANDING_LAYER}.{LANDING_TABLE}"
        self._switch({key: self._write(key, type_fields(rows, self.dictionary, lenient_points=lenient_points))})

    def landing_rows(self, batch: dt.date | None = None) -> DataFrame:
        """Landing rows of one batch or all, as they are now: later writes do not change them."""
        folders = self.snapshots.read().get(f"{LANDING_LAYER}.{LANDING_TABLE}", {})
        if batch is None:
            return self.spark.table(self.landing)
        schema = self.landing_schema()
        folder = folders.get(batch.isoformat())
        if folder is None:
            return self.spark.createDataFrame([], schema)
        # The date is read from the folder's name, not put into the query, so that loads of all days share compiled code.
        return self.spark.read.schema(schema).option("basePath", folder.rsplit("/", 1)[0]).parquet(folder)

    # Dimensions -------------------------------------------------------------------

    def _local(self, spec: DimensionSpec, keys: dict[object, int]) -> DataFrame:
        """A small dimension as a table: Spark need not read any file for it."""
        schema = self.dimension_schema(spec)
        kind = pa.date32() if isinstance(schema[spec.member].dataType, DateType) else pa.string()
        return self.spark.createDataFrame(pa.table({TABLE_ID: pa.array(keys.values(), pa.int64()), spec.member: pa.array(keys, kind)}), schema)

    def _small_members(self, spec: DimensionSpec) -> dict[object, int] | None:
        """The key of each member, or None for a dimension that is not small."""
        folder = self.snapshots.read().get(f"{BUSINESS_LAYER}.{spec.table}", {}).get("")
        if folder is None:
            return {}
        if folder not in self._small:
            first = self.spark.read.schema(self.dimension_schema(spec)).parquet(folder).limit(SMALL_DIMENSION + 1).collect()
            if len(first) > SMALL_DIMENSION:
                return None
            self._small[folder] = {r[1]: r[0] for r in first}
        return self._small[folder]

    def members(self, spec: DimensionSpec) -> DataFrame:
        """Keys and members of a dimension as they are now."""
        small = self._small_members(spec)
        if small is not None:
            return self._local(spec, small)
        folder = self.snapshots.read()[f"{BUSINESS_LAYER}.{spec.table}"][""]
        return self.spark.read.schema(self.dimension_schema(spec)).parquet(folder)

    def seed_dimension(self, spec: DimensionSpec, members: DataFrame) -> None:
        """Add existing members with the keys they already have (``_table_id``, member)."""
        self._switch(self._write_dimension(spec, self.members(spec).unionByName(members)))

    def _new_members(self, source_rows: DataFrame, existing: dict[DimensionSpec, DataFrame]) -> DataFrame:
        """Members in ``source_rows`` (landing-typed) that their dimension lacks: ``_dim`` and ``_member``, as text.

        One plan serves all dimensions: the rows become (dimension, member)
        pairs, and one distinct and one anti join leave the new ones.
        """
        pairs = F.explode(
            F.array(*[F.struct(F.lit(d.table).alias("_dim"), F.col(_q(d.source)).cast("string").alias("_member")) for d in existing])
        )
        candidates = source_rows.select(pairs.alias("p")).select("p.*").where(F.col("_member").isNotNull())
        known = [m.select(F.lit(d.table).alias("_dim"), F.col(d.member).cast("string").alias("_member")) for d, m in existing.items()]
        return candidates.join(reduce(DataFrame.unionByName, known), ["_dim", "_member"], "left_anti").distinct()

    def _add_members(self, source_rows: DataFrame, specs: Sequence[DimensionSpec], empty: bool = False) -> dict[str, dict[str, str]]:
        """Write each dimension that gains members from ``source_rows`` whole to a new folder.

        New keys lie above the dimension's largest one; existing members keep
        theirs. ``empty`` starts from dimensions without members.
        """
        small = {d: {} if empty else self._small_members(d) for d in specs}
        existing = {d: self.members(d) if keys is None else self._local(d, keys) for d, keys in small.items()}
        fresh = self._new_members(source_rows, existing)
        few = fresh.limit(SMALL_DIMENSION + 1).collect()
        written = {}
        if len(few) > SMALL_DIMENSION or (few and None in small.values()):
            # Numbering reads its input twice and needs the same rows both times.
            fresh = fresh.checkpoint(eager=True)
            for d, members in existing.items():
                own = fresh.where(F.col("_dim") == d.table).select(F.col("_member").cast(members.schema[d.member].dataType).alias(d.member))
                top = members.agg(F.max(TABLE_ID)).first()[0] or 0
                if own.limit(1).collect():
                    written |= self._write_dimension(d, members.unionByName(with_row_index(own, TABLE_ID, max(0, top) + 1)))
            return written
        for d, keys in small.items():
            new = sorted(r["_member"] for r in few if r["_dim"] == d.table)
            if new:
                if isinstance(self.dimension_schema(d)[d.member].dataType, DateType):
                    new = [dt.date.fromisoformat(x) for x in new]
                first = max(0, *keys.values(), 0) + 1
                grown = {**keys, **dict(zip(new, range(first, first + len(new))))}
                folders = self._write(f"{BUSINESS_LAYER}.{d.table}", self._local(d, grown).coalesce(1))
                self._small[folders[""]] = grown
                written[f"{BUSINESS_LAYER}.{d.table}"] = folders
        return written

    def _write_dimension(self, spec: DimensionSpec, members: DataFrame) -> dict[str, dict[str, str]]:
        """Write a whole dimension to a new folder; refuse it if a member or a key is NULL or comes twice."""
        key = f"{BUSINESS_LAYER}.{spec.table}"
        folders = self._write(key, members)
        stored = self.spark.read.schema(members.schema).parquet(folders[""])
        values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in members.columns])
        counts = stored.select(F.explode(values).alias("v")).select("v.*").groupBy("column", "value").count()
        bad = counts.where("count > 1 or value is null").select("column").limit(20).collect()
        if bad:
            raise IntegrityError(f"{spec.table}: repeated or NULL {sorted({r[0] for r in bad})}")
        return {key: folders}

    def load_dimensions(self, source_rows: DataFrame, specs: Sequence[DimensionSpec] | None = None) -> None:
        """Add the new members found in ``source_rows`` (landing-typed) to each dimension."""
        written = self._add_members(source_rows, specs or self.dimensions)
        if written:
            self._switch(written)

    # Facts --------------------------------------------------------------------------

    def with_dimension_keys(self, rows: DataFrame, members: dict[DimensionSpec, DataFrame] | None = None) -> DataFrame:
        """Swap each dimension's source field for its surrogate key, which comes last.

        Each dimension is matched with a left join, so no row is lost and a
        NULL member gives a NULL key. A member that its dimension lacks fails
        the query, so no fact with an unknown key is ever written whole.
        """
        keys = []
        fields = [_q(c) for c in rows.columns if c not in {d.source for d in self.dimensions}]
        for i, d in enumerate(self.dimensions):
            m, k, source = f"_member{i}", f"_key{i}", F.col(_q(d.source))
            dim = (members[d] if members else self.members(d)).select(F.col(d.member).alias(m), F.col(TABLE_ID).alias(k))
            rows = rows.join(dim, source == F.col(m), "left")
            unknown = F.raise_error(F.concat(F.lit(f"{d.table} lacks the member "), source.cast("string"))).cast("long")
            keys.append(F.when(source.isNotNull() & F.col(k).isNull(), unknown).otherwise(F.col(k)).alias(d.foreign_key))
        return rows.select(*fields, *keys)

    def fact_rows(self, source_rows: DataFrame, members: dict[DimensionSpec, DataFrame] | None = None) -> DataFrame:
        """Key landing rows and swap each dimension field for its surrogate key.

        Rows are numbered where they are read (no shuffle). The foreign keys
        come out last; :meth:`conform_fact` puts them in place.
        """
        rows = self.with_dimension_keys(source_rows.withColumn(TABLE_ID, fact_key(F.col(BATCH_DATE))), members)
        names = dict(zip(self.dictionary.names, self.dictionary.business_names()))
        return rows.withColumnsRenamed({s: b for s, b in names.items() if s in rows.columns})

    def conform_fact(self, rows: DataFrame) -> DataFrame:
        return conform_to_table(rows, self.fact_schema())

    def load_fact(self, batch: dt.date) -> None:
        """Build and write the fact partition of one landed batch."""
        date_key = next((d.foreign_key for d in self.dimensions if d.name == "incident_date"), None)
        key = f"{BUSINESS_LAYER}.{FACT_TABLE}"
        self._switch({key: self._write(key, self.fact_rows(self.landing_rows(batch)), batch, sort_by=date_key)})

    # Loads ----------------------------------------------------------------------

    def daily_load(
        self, extract: DataFrame, execution_date: str, lenient_points: bool = False, typed: bool = False
    ) -> None:
        """Load one day's file into landing, the dimensions and the fact.

        ``extract`` holds ``extract_date`` and the fields under their source
        names, as text (or already typed when ``typed``); the day's rows are
        those whose ``extract_date`` is the execution date, a filter that
        reaches the scan. A day without rows still replaces its (empty) batch.
        """
        batch = dt.datetime.strptime(execution_date, "%Y%m%d").date()
        rows = dated_batch(extract, execution_date).drop("extract_date")
        self.land(rows, batch, lenient_points=lenient_points, typed=typed)
        self.load_dimensions(self.landing_rows(batch))
        self.load_fact(batch)

    def load_batches(self, extract: DataFrame, execution_dates: Sequence[str], lenient_points: bool = False) -> None:
        """Load several days' files at once, each day replacing its own batch.

        Batches hold the same rows as after one :meth:`daily_load` a day, but
        landing, dimensions and fact are each written once, whatever the number
        of days. A day without rows keeps the batch it has.
        """
        rows = extract.where(F.col(EXTRACT_DATE).isin(list(execution_dates)))
        self.land_all(rows.withColumn(BATCH_DATE, batch_date_of(F.col(EXTRACT_DATE))).drop(EXTRACT_DATE), lenient_points)
        batches = [dt.datetime.strptime(x, "%Y%m%d").date() for x in execution_dates]
        landed = self.landing_rows().where(F.col(BATCH_DATE).isin(batches))
        self.load_dimensions(landed)
        key = f"{BUSINESS_LAYER}.{FACT_TABLE}"
        self._switch({key: self._write(key, self.fact_rows(landed))})

    def merge_current(self, batch_rows: DataFrame) -> None:
        """Upsert typed rows (source names and ``batch_date``) into the current table by ID.

        The newest ``data_as_of`` wins, then the later batch; merging a batch
        again changes nothing, and merging batches one by one equals merging
        them all at once. Each merge writes the current table anew, so on large
        inputs merge many days at once (the rule is associative).
        """
        from starload.model import VERSION_FIELD
        from starload.operators.current import merge_current

        rows = conform_to_table(batch_rows, self.landing_schema())
        key = f"{LANDING_LAYER}.{CURRENT_TABLE}"
        self._switch({key: self._write(key, merge_current(self.spark.table(self.current), rows, ID_FIELD, VERSION_FIELD, BATCH_DATE))})

    def write_history(self, rows: DataFrame) -> None:
        """Replace the history table with the versions found in typed rows (source names and ``batch_date``)."""
        key = f"{LANDING_LAYER}.{HISTORY_TABLE}"
        self._switch({key: self._write(key, exposure_versions(rows))})

    def rollback(self, batch: dt.date) -> None:
        """Remove one batch from landing and fact together; dimensions keep every member and key."""
        gone = {batch.isoformat(): None}
        self._switch({f"{LANDING_LAYER}.{LANDING_TABLE}": gone, f"{LANDING_LAYER}.{QUARANTINE_TABLE}": gone, f"{BUSINESS_LAYER}.{FACT_TABLE}": gone})

    def drop_business(self) -> None:
        """Empty the business layer."""
        self._switch({}, emptied=[k for k in self._tables() if k.startswith(f"{BUSINESS_LAYER}.")])

    def rebuild_business(self) -> None:
        """Build dimensions and fact anew from every batch in landing.

        The old ones stay in use until all new ones are written, and are then
        replaced together.
        """
        landed = self.landing_rows()
        changes = self._add_members(landed, self.dimensions, empty=True)
        folder = {d: changes.get(f"{BUSINESS_LAYER}.{d.table}", {}).get("") for d in self.dimensions}
        members = {d: self.spark.read.schema(self.dimension_schema(d)).parquet(f) if f else self._local(d, {}) for d, f in folder.items()}
        key = f"{BUSINESS_LAYER}.{FACT_TABLE}"
        changes[key] = self._write(key, self.fact_rows(landed, members))
        self._switch(changes, emptied=[k for k in self._tables() if k.startswith(f"{BUSINESS_LAYER}.")])

    def merge_members(self, spec: DimensionSpec) -> DataFrame:
        """Merge members of a text dimension that differ only in case or outer spaces.

        Of each set of variants the member that most fact rows hold stays,
        then the first in code-point order. Fact rows of the others take its
        key, and the others leave the dimension, in one switch of both tables.
        Only batches that hold such rows are written anew. Returns one row per
        member before the merge: ``member``, ``kept_member`` and ``fact_rows``.
        """
        if not isinstance(self.dimension_schema(spec)[spec.member].dataType, StringType):
            raise ValueError(f"{spec.name} has no text members")
        fact, fk = self.spark.table(self.fact), F.col(spec.foreign_key)
        held = fact.where(fk.isNotNull()).groupBy(fk.alias(TABLE_ID)).agg(F.count(F.lit(1)).alias("fact_rows"))
        members = self.members(spec).join(held, TABLE_ID, "left").select(
            TABLE_ID, F.col(spec.member).alias("member"), F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.lower(F.trim(F.col(spec.member))).alias("variant_of"),
        )
        kept = members.groupBy("variant_of").agg(F.min(F.struct(-F.col("fact_rows"), "member", TABLE_ID)).alias("kept"))
        report = members.join(kept, "variant_of").select("member", F.col("kept.member").alias("kept_member"), "fact_rows", TABLE_ID, F.col(f"kept.{TABLE_ID}").alias("kept_id"))
        folder = f"{self.location}/merges/{uuid.uuid4().hex}"
        report.write.parquet(folder)
        report = self.spark.read.schema(report.schema).parquet(folder)

        moved = report.where(F.col(TABLE_ID) != F.col("kept_id")).select(F.col(TABLE_ID).alias("_old"), F.col("kept_id").alias("_new"))
        touched = fact.join(moved, fk == F.col("_old"), "left_semi").select(BATCH_DATE).distinct()
        batches = [r[0] for r in touched.collect()]
        changes = {}
        if batches:
            rows = fact.where(F.col(BATCH_DATE).isin(batches)).join(moved, fk == F.col("_old"), "left")
            key = f"{BUSINESS_LAYER}.{FACT_TABLE}"
            changes[key] = self._write(key, rows.withColumn(spec.foreign_key, F.coalesce("_new", fk)).drop("_old", "_new"))
        if moved.limit(1).collect():
            changes |= self._write_dimension(spec, self.members(spec).join(moved, F.col(TABLE_ID) == F.col("_old"), "left_anti"))
            self._switch(changes)
        return report.select("member", "kept_member", "fact_rows")

    def fact_differences(self) -> DataFrame:
        """Rows that were lost, doubled or changed between landing and fact, counted per batch and ID.

        Fact rows are compared with their dimension keys read as members.
        """
        landed = self.landing_rows()
        facts = self.star_view().drop(TABLE_ID).toDF(*landed.columns)
        found = row_differences(landed, facts, [BATCH_DATE, ID_FIELD])
        return found.withColumnsRenamed({"left_rows": "landing_rows", "right_rows": "fact_rows"})

    def star_view(self, batch: dt.date | None = None) -> DataFrame:
        """Fact rows with each dimension key replaced in place by its member."""
        fact = self.spark.table(self.fact)
        if batch is not None:
            fact = fact.where(F.col(BATCH_DATE) == F.lit(batch))
        for i, d in enumerate(self.dimensions):
            k, m = f"_key{i}", f"_member{i}"
            dim = self.spark.table(self.dim(d)).select(F.col(TABLE_ID).alias(k), F.col(d.member).alias(m))
            fact = fact.join(dim, F.col(d.foreign_key) == F.col(k), "left").drop(k)
        cols = []
        for c in fact.columns:
            spec = next((d for d in self.dimensions if d.foreign_key == c), None)
            if spec is not None:
                i = self.dimensions.index(spec)
                cols.append(F.col(f"_member{i}").alias(spec.member))
            elif not c.startswith("_member"):
                cols.append(F.col(_q(c)))
        return fact.select(*cols)
