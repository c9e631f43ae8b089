"""Runnable sales and finance queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import sales as ops
from eventlake.operators import statements
from eventlake.session import use_utc
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def event_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return ops.event_daily_sales(_tables(spark, base).tickets)


def event_revenue_comparison(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.event_revenue_comparison(t.gatherings, t.tickets, t.ledger)


def cancelled_event_exposure(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.cancelled_event_exposure(t.gatherings, t.tickets, t.ledger)


def organizer_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = _tables(spark, base)
    return ops.organizer_leaderboard(t.gatherings, t.accounts, t.tickets, k)


def workspace_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.workspace_daily_summary(t.gatherings, t.tickets)


def ledger_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return ops.ledger_daily_totals(_tables(spark, base).ledger)


def daily_kpi_series(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.daily_kpi_series(t.registrations, t.ledger)


def ticket_price_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_price_stats(_tables(spark, base).tickets)


def approx_ticket_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_ticket_price_quantiles(_tables(spark, base).tickets)


def upcoming_events_capacity(spark: SparkSession, base: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    return ops.upcoming_events_capacity(_tables(spark, base).gatherings, as_of)


def event_sales_velocity(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    t = _tables(spark, base)
    return ops.event_sales_velocity(t.gatherings, t.tickets, days)


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    return statements.account_statements(_tables(spark, base).ledger)
