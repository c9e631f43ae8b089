"""Runnable change-log queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import changes as ops
from eventlake.session import use_utc
from eventlake.sources.tables import Tables


def _changes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, base).account_changes


def apply_account_changes(spark: SparkSession, base: str) -> DataFrame:
    return ops.apply_account_changes(_changes(spark, base))


def accounts_as_of(spark: SparkSession, base: str, as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    return ops.accounts_as_of(_changes(spark, base), as_of)


def account_change_history(spark: SparkSession, base: str) -> DataFrame:
    return ops.account_change_history(_changes(spark, base))
