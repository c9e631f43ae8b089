"""Runnable activity-document queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import activity as ops
from eventlake.session import use_utc
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def activity_rollup(spark: SparkSession, base: str) -> DataFrame:
    return ops.activity_rollup(_tables(spark, base).activity_docs)


def referrer_daily_views(spark: SparkSession, base: str) -> DataFrame:
    return ops.referrer_daily_views(_tables(spark, base).activity_docs)


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return ops.daily_active_users(_tables(spark, base).activity_docs)


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_daily_active_users(_tables(spark, base).activity_docs)


def top_pages(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return ops.top_pages(_tables(spark, base).activity_docs, k)


def registration_funnel(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.registration_funnel(t.gatherings, t.activity_docs, t.registrations, t.tickets)


def cross_source_event_activity(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.cross_source_event_activity(t.gatherings, t.accounts, t.activity_docs, t.registrations)
