"""Web archives (WARC): writing pages, and reading records back from many tasks at once.

An archive is cut wherever a record could begin, so any task can start in the
middle of a file. A page may itself hold the mark that begins a record, so a
candidate counts only if it lies on the chain of records that starts at the
beginning of its file: each record's length says where the next one begins.
Candidates that follow each other directly form runs, and pointer jumping over
the runs finds those that the chain reaches, in steps that grow with the
logarithm of their number.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.storage import saved

MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_BYTES = 1000
BROADCAST_ROWS = 1_000_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _small(table: DataFrame) -> DataFrame:
    """A saved table, broadcast where it has few enough rows; else joins with it shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to new archives under ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is a response and the others are revisits that refer to it and
    carry no payload. A null payload is written as an empty one, a null url as
    an empty address. Ids must not be null; of rows that repeat the largest id
    of a payload, all are responses.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"), body.alias("html"), F.sha1(body).alias("digest"))
    long = F.octet_length("html") >= REVISIT_BYTES
    shared = rows.where(long).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(_small(saved(shared)), "digest", "left").withColumn("revisit", F.coalesce(long & (F.col("first") != F.col("id")), F.lit(False)))
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.concat(F.lit(_HTTP), "html"))
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    headers = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), name(F.col("first")))),
        F.concat(F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string")),
    )
    rows.select(F.concat(F.lit(MARK), headers, F.lit(END), block).alias("value")).write.option("lineSep", END).text(path)


_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.I)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between the marks of each file, in file order within each split (``block``)."""
    pieces = spark.read.option("lineSep", MARK).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))


def _numbered(columns: str, describe):
    """Number the pieces of each split from 0, with what ``describe`` says of each."""

    def run(batches):
        place, number, at = None, 0, 0
        for batch in batches:
            rows = []
            for file, block, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != place:
                    place, number, at = (file, block), 0, 0
                rows.append((file, block, number, *describe(value, at)))
                number, at = number + 1, at + len(value) + len(MARK)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES[columns])] if rows else [pa.array([], t) for t in _TYPES[columns]], names=columns.split())

    return run


_CANDIDATE = "file block number at size next"
_PAYLOAD = "file block number value"
_TYPES = {
    _CANDIDATE: [pa.string(), *[pa.int64()] * 5],
    _PAYLOAD: [pa.string(), pa.int64(), pa.int64(), pa.binary()],
}


def _candidate(value: bytes, at: int) -> tuple[int, int, int | None]:
    """Where a piece begins in its split, its size with the mark behind it, and how far on the next record's would be."""
    head = value.find(END.encode())
    length = _LENGTH.search(b"\r\n" + value[: head + 2]) if head >= 0 else None
    return at, len(value) + len(MARK), head + 2 * len(END) + int(length[1]) + len(MARK) if length else None


def _reached(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``at``, ``next``) on the chain from the first piece of each file."""
    # A run is a stretch of a split in which each candidate's successor is the very next one.
    before = Window.partitionBy("file", "block").orderBy("at")
    starts = F.coalesce((F.lag("next").over(before) != F.col("at")), F.lit(True))
    rows = saved(candidates.withColumn("starts", starts).withColumn("run", F.max(F.when(F.col("starts"), F.col("at"))).over(before)))
    last = rows.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit"))
    jumps = last.join(rows.select("file", F.col("at").alias("exit"), F.col("run").alias("to")), ["file", "exit"]).select("file", "run", F.col("exit").alias("entry"), "to")
    jumps = saved(jumps)
    # A run is reached from the earliest place at which the chain enters it.
    reached = rows.where(F.col("at") == len(MARK)).select("file", "run", F.col("at").alias("entry"))
    count = 0
    while (now := (reached := saved(reached)).count()) != count:
        count = now
        new = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.union(new).groupBy("file", "run").agg(F.min("entry").alias("entry"))
        # Each jump now leads as far as two did.
        far = jumps.select("file", F.col("run").alias("to"), F.col("entry").alias("entry2"), F.col("to").alias("to2"))
        jumps = saved(jumps.join(far, ["file", "to"]).select("file", "run", F.col("entry2").alias("entry"), F.col("to2").alias("to")))
    return rows.join(reached, ["file", "run"]).where(F.col("at") >= F.col("entry")).select("file", "at", "next")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``: ``headers`` (a map with lower-case names) and ``payload`` (binary).

    The payload is the record's block without its HTTP headers. Marks inside
    payloads do not cut records. A file's chain ends at the first record whose
    length does not lead to another one; what lies behind it is not read.
    """
    pieces = _pieces(spark, path)
    found = saved(pieces.mapInArrow(_numbered(_CANDIDATE, _candidate), "file string, block long, number long, at long, size long, next long"))
    sizes = found.groupBy("file", "block").agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")
    placed = found.join(sizes.select("file", "block", offset.alias("offset")), ["file", "block"])
    placed = placed.select("file", "block", "number", (F.col("offset") + F.col("at")).alias("at"), (F.col("offset") + F.col("at") + F.col("next")).alias("next"))
    records = _reached(placed.select("file", "block", "at", "next")).withColumnRenamed("at", "record")
    # A piece belongs to the last record that begins before it.
    owned = placed.join(records.select("file", F.col("record").alias("at"), F.col("record"), F.col("next").alias("until")), ["file", "at"], "left")
    order = Window.partitionBy("file").orderBy("at")
    owner = [F.last(c, True).over(order).alias(c) for c in ("record", "until")]
    owned = owned.select("file", "block", "number", "at", *owner).withColumn("record", F.when(F.col("at") < F.col("until"), F.col("record")))
    # Nearly all pieces are a whole record. Only those that are not need to be looked up: parts of a record, and what no record holds.
    cut = owned.groupBy("file", "record").agg(F.count("*").alias("n")).where("n > 1 and record is not null").select("file", "record", F.lit(True).alias("cut"))
    odd = owned.join(cut, ["file", "record"], "left").where("record is null or cut is not null")
    odd = _small(saved(odd.select("file", "block", "number", "at", "record", F.lit(True).alias("odd"))))
    values = pieces.mapInArrow(_numbered(_PAYLOAD, lambda value, at: (value,)), "file string, block long, number long, value binary")
    values = values.join(odd, ["file", "block", "number"], "left")
    parts = values.where("record is not null").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    whole = values.where("odd is null").select(F.array(F.struct("at", "value")).alias("parts")).union(parts.select("parts"))

    def parse(batches):
        for batch in batches:
            headers, payloads = [], []
            for parts in batch.column(0).to_pylist():
                head, _, block = MARK.encode().join(p["value"] for p in parts).partition(END.encode())
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
                fields = {k.lower(): v for k, v in fields.items()}
                block = block[: int(fields["content-length"])]
                headers.append(list(fields.items()))
                payloads.append(block.partition(END.encode())[2] if fields.get("content-type", "").startswith("application/http") else block)
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())], names=["headers", "payload"])

    return whole.select("parts").mapInArrow(parse, "headers map<string,string>, payload binary")
