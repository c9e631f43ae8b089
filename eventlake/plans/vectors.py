"""Runnable vector-collection and retrieval queries, keyword search included, over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import keywords
from eventlake.operators import vectors as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def _corpus(t: Tables) -> DataFrame:
    return ops.searchable(ops.current_vectors(t.event_vectors), "event_id")


def _queries(t: Tables) -> DataFrame:
    return ops.searchable(t.search_queries, "query_id")


def vector_collection_load(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Upsert each event's current embedding into the collection table (by event id, the
    newer embedding winning) and return the collection."""
    current = ops.current_vectors(_tables(spark, base).event_vectors)
    table = table or f"{new_run_dir(spark, 'vectors')}/collection"
    lake.upsert(spark, table, current, ["event_id"], ["embedded_at", "model"])
    return lake.read_lake(spark, table)


def vector_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = _tables(spark, base)
    return ops.exact_top_k(spark, _queries(t), _corpus(t), k)


def approx_vector_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """About the nearest events per search query, from an index of lists of similar embeddings."""
    t = _tables(spark, base)
    return ops.nearest(_queries(t), _corpus(t), k)


def semantic_event_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` upcoming public published events most similar to each search query; an
    event is eligible for a query only if it starts at or after the query was asked."""
    t = _tables(spark, base)
    events = (t.gatherings.where((F.col("status") == "published") & F.col("is_public"))
              .select(F.col("id"), "title", "start_time"))
    corpus = _corpus(t).join(events.select("id", "start_time"), "id", "left_semi").join(
        events.select("id", "start_time"), "id")
    queries = ops.searchable(t.search_queries.select("query_id", "embedding", "asked_at"), "query_id").join(
        t.search_queries.select(F.col("query_id").alias("id"), "asked_at"), "id")
    top = ops.exact_top_k(spark, queries, corpus, k, query_gate=F.unix_micros("asked_at"),
                          corpus_gate=F.unix_micros("start_time"))
    return (top.join(events.select(F.col("id").alias("event_id"), "title", "start_time"), "event_id")
            .select("query_id", "rank", "event_id", "title", "start_time", "score"))


def similar_events(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each event with a usable embedding, about the ``k`` most similar other events."""
    t = _tables(spark, base)
    top = ops.nearest(None, _corpus(t), k)
    return top.select(F.col("query_id").alias("event_id"), "rank", F.col("event_id").alias("neighbor_id"), "score")


def keyword_event_search(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` events whose words match each search query best."""
    t = _tables(spark, base)
    return keywords.keyword_event_search(t.search_queries, t.gatherings, k)
