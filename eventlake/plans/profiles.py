"""Runnable catalog profiles of the ten source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.operators import profiles as ops
from eventlake.session import use_utc
from eventlake.sources.tables import read_table


def _sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_table(spark, base, name) for name in schemas.TABLES}


def table_profiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.table_profiles(_sources(spark, base))


def approx_table_profiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_table_profiles(_sources(spark, base))
