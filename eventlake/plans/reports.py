"""Runnable reporting queries and the report-table refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import as_date, utc_date
from eventlake.operators import reports as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def daily_status_counts(spark: SparkSession, base: str, ds=ops.DEFAULT_DS) -> DataFrame:
    return ops.daily_status_counts(_tables(spark, base).gatherings, ds)


def daily_registrations(spark: SparkSession, base: str, ds=ops.DEFAULT_DS) -> DataFrame:
    return ops.daily_registrations(_tables(spark, base).registrations, ds)


def daily_ticket_sales(spark: SparkSession, base: str, ds=ops.DEFAULT_DS) -> DataFrame:
    return ops.daily_ticket_sales(_tables(spark, base).tickets, ds)


def top_events_of_day(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, k: int = 10) -> DataFrame:
    t = _tables(spark, base)
    return ops.top_events_of_day(t.gatherings, t.registrations, ds, k)


def weekly_report(spark: SparkSession, base: str, as_of=ops.DEFAULT_WEEK_AS_OF) -> DataFrame:
    t = _tables(spark, base)
    return ops.weekly_report(t.gatherings, t.registrations, t.tickets, as_of)


def weekly_report_corrected(spark: SparkSession, base: str, as_of=ops.DEFAULT_WEEK_AS_OF) -> DataFrame:
    t = _tables(spark, base)
    return ops.weekly_report(t.gatherings, t.registrations, t.tickets, as_of, corrected=True)


def period_reports(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.period_reports(t.gatherings, t.registrations, t.tickets)


def store_reports(spark: SparkSession, reports: DataFrame, table: str) -> None:
    """Store report rows in the dashboard table, replacing only the same kind of report for the
    same dates."""
    lake.overwrite_partitions(reports, table, ["report_type", "report_date"])


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    return lake.read_partitioned(spark, table, ops.REPORT_SCHEMA)


def daily_report(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, as_of=None,
                 table: str | None = None) -> DataFrame:
    """Compute the daily report for ``ds``, store it in the report table (replacing only
    that date) and return the stored row."""
    t = _tables(spark, base)
    table = table or f"{new_run_dir(spark, 'reports')}/daily_report"
    store_reports(spark, ops.daily_report(t.gatherings, t.registrations, t.tickets, ds, as_of), table)
    return read_reports(spark, table).where(F.col("report_date") == F.lit(as_date(ds)))


def report_table_refresh(spark: SparkSession, base: str, first="2024-01-01", last="2024-03-31",
                         rerun="2024-02-15", table: str | None = None) -> DataFrame:
    """Fill the report table with the daily report of every day from ``first`` to ``last``
    (one job for the whole range), recompute ``rerun`` once more, and return the range as
    stored. Dates outside the range that the table already held are left untouched."""
    t = _tables(spark, base)
    table = table or f"{new_run_dir(spark, 'reports')}/daily_report"
    store_reports(spark, ops.daily_reports(t.gatherings, t.registrations, t.tickets, first, last), table)
    if rerun is not None:
        store_reports(spark, ops.daily_report(t.gatherings, t.registrations, t.tickets, rerun), table)
    return read_reports(spark, table).where(
        (F.col("report_date") >= F.lit(as_date(first))) & (F.col("report_date") <= F.lit(as_date(last))))


def monthly_report(spark: SparkSession, base: str, first=None, last=None, table: str | None = None) -> DataFrame:
    """Compute the monthly report of every month from ``first`` to ``last`` (by default, all
    months in which something was created or an event starts), store the rows in the report
    table beside the daily ones (replacing only those months' rows) and return them as stored."""
    t = _tables(spark, base)
    if first is None or last is None:
        times = t.gatherings.select(F.explode(F.array("created_at", "start_time")).alias("at")).union(
            t.registrations.select("created_at")).union(t.tickets.select("created_at"))
        span = times.agg(F.min(utc_date("at")).alias("first"), F.max(utc_date("at")).alias("last")).first()
        first, last = first or span.first, last or span.last
    table = table or f"{new_run_dir(spark, 'reports')}/monthly_report"
    rows = ops.monthly_reports(t.gatherings, t.registrations, t.tickets, first, last)
    store_reports(spark, rows, table)
    return read_reports(spark, table).where(F.col("report_type") == "monthly")
