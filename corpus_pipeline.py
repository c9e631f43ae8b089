"""From raw documents to token ids: quality filter, near-duplicates, secrets, source mix, encoding.

Every stage is a function of (session, documents, folder of tables) that returns the documents it
leaves, with the columns of documents; only the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import bpe, jaccard_join, mixing, quality, secret_scan
from eventlake.llm.queries import GOOD_SCORE, quality_rules, trained_secrets, vocabulary
from eventlake.session import ensure_checkpoint_dir, new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules do not reject."""
    ensure_checkpoint_dir(spark)
    known = docs.select("doc_id", quality.statistics("text").alias("stats"))
    rules = quality_rules(known, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(rules.score(quality.statistics("text")) >= GOOD_SCORE)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id; rows without an id
    all stay."""
    first = jaccard_join.similar_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    spans = secret_scan.secrets("text", trained_secrets(docs.select("text")))
    text = secret_scan.masked("text", spans)
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    mixed = mixing.mix(docs, into="_mix").where("_mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    definition = vocabulary("byte_bpe_50k.json")
    both = docs.select("doc_id", "lang", "source", "text", bpe.round_trip("text", definition).alias("both"))
    return both.select("doc_id", "lang", "source", "both.ids", F.size("both.ids").alias("n_tokens"), (
        F.col("both.decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram similarity join", different_documents),
    ("secret scan", masked_documents),
    ("source mix", mixed_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the shared
    folder, so a lost executor never costs more than the stage it worked on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
