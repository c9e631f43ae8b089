"""Jobs over a folder of Parquet tables (documents, labels, embeddings, pages)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (bpe, jaccard_join, mixing, quality, repeated_text, secret_scan, source_divergence,
                           token_counts, url_filter, vector_dedup, vector_search, warc)
from eventlake.session import ensure_checkpoint_dir, new_run_dir

# Documents whose remainder is 0 never teach the quality classifier; they measure it.
FOLDS = 5
GOOD_SCORE = 0.3
TOKEN_LIMIT = 2048
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def vocabulary(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from a folder (TOKENIZER_DIR unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count, and digests of the comma-joined
    ids and of the decoded text. A null text counts as empty."""
    definition = vocabulary("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = documents.select("doc_id", bpe.round_trip("text", definition).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def quality_rules(documents: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Rules learned from the labelled documents outside the held-out fifth; documents have the
    columns doc_id and stats."""
    known = labels.where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return quality.train(documents.join(known, "doc_id").select("stats", "label").checkpoint())


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from rules learned on the labelled ones."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", quality.statistics("text").alias("stats")).checkpoint()
    rules = quality_rules(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    score = rules.score(F.col("stats"))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mixing.mix(documents).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def trained_secrets(documents: DataFrame) -> list[float]:
    """Character models learned from the secrets and the long words of all documents."""
    text = F.coalesce("text", F.lit(""))
    return secret_scan.train(documents.select(F.explode(secret_scan.labelled_samples(text)).alias("s")).select("s.*"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known kind, and all spans in code points."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = documents.select("doc_id", secret_scan.secrets("text", trained_secrets(documents)).alias("all"))
    known = F.filter("all", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    kinds = F.transform("all", lambda s: F.element_at(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"] + 1))
    counts = [F.size(F.array_remove(kinds, kind)) for kind in secret_scan.KINDS[:3]]
    counts = [(F.size("all") - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, secret_scan.KINDS)]
    return spans.select("doc_id", *counts, F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("all")).alias("spans"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    definition = vocabulary("word_bpe_49k.json")
    text = F.coalesce("text", F.lit(""))
    counted = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.count_tokens("text", definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of cosine 0.95 or more."""
    return vector_dedup.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product, in steps of 1/256, for every fiftieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.when(
        vector_search.finite(F.col("embedding")), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))).alias("v"))
    return vector_search.top_k(rows, rows.where("id % 50 = 0"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word sequences."""
    return jaccard_join.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes or more that repeat."""
    rows = repeated_text.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.divergence(spark.read.parquet(f"{folder}/documents.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold, in the order of their URLs.

    Pages have no capture time, but their ids grow; one step of the id stands for a microsecond.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        F.col("page_id").alias("id"), "url", F.timestamp_micros("page_id").alias("date"), F.col("html").alias("payload"))
    target = new_run_dir(spark, "archives")
    warc.write_archives(pages, f"{target}/archives")
    history = warc.capture_history(spark, f"{target}/archives", f"{target}/runs")
    return history.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "key", "date", "archive", "offset")
