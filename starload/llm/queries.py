"""The operators applied to a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import alignment, exact_dedup, html_text, jaccard_join, lm_score, packing, pieces, pii, quality, sharding, toxicity, warc
from starload.llm.storage import read_table, saved
from starload.plans.warehouse import ensure_checkpoint_dir


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingles have a Jaccard index of 0.9 or more."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, under a slot map of this run's own."""
    map_path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/slot-map-{uuid.uuid4().hex}"
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), map_path, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge(read_table(spark, folder, "documents"), measures=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "rejected_by")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, capacity=2048)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, labels.where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns' spans, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = pii.personal_data(documents, pii.fit(documents))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ["email", "ip", "card", "phone"]), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and describe each page's record."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(F.col("headers")[name], "([0-9-]+)>$", 1).try_cast("long")
    records = saved(
        warc.read_archives(spark, path).select(
            page("warc-record-id").alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest"),
            F.col("headers")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"),
        )
    )
    # A revisit's payload is that of the response it refers to.
    full = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.first("bytes").alias("full_bytes"), F.first("digest").alias("full_digest"))
    revisits = records.where("refers_to is not null").join(full, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "bytes"), F.coalesce("full_digest", "digest"), "record_type", "refers_to"
    )
    # Responses refer to nothing and stay out of the join, where they would all meet in one task.
    responses = records.where("refers_to is null").select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.union(revisits)


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives the text back."""
    documents = read_table(spark, folder, "documents")
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_documents(documents, model, decoded="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.crc32("decoded").alias("text_crc32"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark passages rather than the corpus."""
    return lm_score.score(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    models = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(models, "byte_bpe_50k.json")) as a, open(os.path.join(models, "piece_bpe_32k.model"), "rb") as b:
        return alignment.align(read_table(spark, folder, "documents"), a.read(), b.read())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract(read_table(spark, folder, "pages"), keep=("url",)).withColumn("n_chars", F.length("text").cast("long"))
