"""Runnable queries about people and their data over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.operators import people as ops
from eventlake.session import use_utc
from eventlake.sources.tables import Tables, read_table


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return ops.linked_accounts(t.accounts, t.account_changes)


def personal_data_inventory(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.personal_data_inventory({name: read_table(spark, base, name) for name in schemas.TABLES})
