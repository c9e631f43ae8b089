"""Runnable data-quality queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import quality as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.orphan_references(t.gatherings, t.accounts, t.tickets, t.registrations, t.ledger, t.activity_docs)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.duplicate_deliveries(t.activity_docs, t.topic_log, t.account_changes)


def validate_and_quarantine(spark: SparkSession, gatherings: DataFrame, accounts: DataFrame,
                            quarantine: str) -> DataFrame:
    """Write event rows that break a rule, with their rule names, to ``quarantine`` (a new
    folder; an existing one is never replaced) and return the clean rows unchanged."""
    checked = ops.validate_events(gatherings, accounts)
    checked.where(F.size("failed_rules") > 0).write.mode("errorifexists").parquet(quarantine)
    return checked.where(F.size("failed_rules") == 0).drop("failed_rules")


def event_row_validation(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Validate the events table, quarantine failing rows and return the quarantine."""
    t = _tables(spark, base)
    quarantine = quarantine or f"{new_run_dir(spark, 'quarantine')}/gatherings"
    validate_and_quarantine(spark, t.gatherings, t.accounts, quarantine)
    return spark.read.parquet(quarantine).select("id", "failed_rules")


def attendance_counter_drift(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ops.attendance_counter_drift(t.gatherings, t.registrations)


def shared_emails(spark: SparkSession, base: str) -> DataFrame:
    return ops.shared_emails(_tables(spark, base).accounts)


def repeat_attendees(spark: SparkSession, base: str) -> DataFrame:
    return ops.repeat_attendees(_tables(spark, base).registrations)


def duplicate_registrations(spark: SparkSession, base: str) -> DataFrame:
    return ops.duplicate_registrations(_tables(spark, base).registrations)


def approx_unique_attendees_per_event(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_unique_attendees_per_event(_tables(spark, base).registrations)
