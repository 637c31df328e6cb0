"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the same columns; the last one returns packed sequences. Stages
are written as Parquet and read again, so that a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import exact_dedup, jaccard_join, packing, pii, quality
from starload.llm.storage import read_table
from starload.plans.warehouse import ensure_checkpoint_dir


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``row``, with their ``text`` and a unique ``key``, as ids may be missing or repeated.

    A row is known by its file and its place there, which stay the same
    whenever it is read; documents that do not come from files are written
    first. Keys are in order of ``doc_id``, null last, so that of equal texts
    the one with the smallest id stays.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/documents-{uuid.uuid4().hex}"
        docs.write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
        place = docs.metadataColumn("_metadata")
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("place"))
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["text"], key.alias("key"))


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in ``kept``."""
    rows = kept.select(F.col("key.file").alias("file"), F.col("key.place").alias("place"))
    same = (keyed["key"]["file"] == rows["file"]) & (keyed["key"]["place"] == rows["place"])
    return keyed.join(rows, same, "left_semi").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    # Each row goes along with its verdict, so that nothing has to be joined.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.judge(rows, id="row").where("kept").select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    keyed = _keyed(spark, docs)
    return _only(keyed, exact_dedup.exact_duplicates(keyed, id="key").where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are at least 0.8 alike."""
    keyed = _keyed(spark, docs)
    found = jaccard_join.near_duplicates(keyed, id="key", width=5, percent=80)
    return _only(keyed, found.where("component_id = key"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    # Each row goes along whole, so that its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = pii.personal_data(rows, pii.fit(docs), id="row")
    text = pii.redacted(F.col("row.text"), F.col("spans"))
    found = found.withColumn("row", F.col("row").withField("text", text))
    return found.withColumn("row", F.col("row").withField("n_chars", F.length("row.text").cast("long"))).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
