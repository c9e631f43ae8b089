"""Runnable analytics queries over a folder of source tables (default parameters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import analytics as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import topics as topic_sink
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def event_counts(spark: SparkSession, base: str, ds=ops.DEFAULT_DS) -> DataFrame:
    t = _tables(spark, base)
    return ops.event_counts(t.gatherings, t.tickets, t.registrations, ds)


def event_metrics(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    return ops.event_metrics(event_counts(spark, base, ds), as_of)


def metric_messages(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    return ops.metric_messages(event_metrics(spark, base, ds, as_of))


def realtime_dashboard_kpis(spark: SparkSession, base: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, base)
    return ops.realtime_dashboard_kpis(t.gatherings, t.registrations, t.ledger, as_of)


def hourly_event_analytics(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, as_of=ops.DEFAULT_AS_OF,
                           topic: str = "analytics", sink: str | None = None) -> DataFrame:
    """The hourly analytics job: per-event counts and metrics for events created since
    ``ds``, one JSON message per event published to ``topic``; returns what the sink holds
    for this run. Sources are read with their declared schemas and the whole chain is one
    lazy plan with a single action (the publish)."""
    sink = sink or f"{new_run_dir(spark, 'topics')}/messages"
    run_id = topic_sink.publish_messages(metric_messages(spark, base, ds, as_of), topic, sink)
    return topic_sink.read_messages(spark, sink, topic, run_id)
