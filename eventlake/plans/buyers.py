"""Runnable queries on tickets and their buyers over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import buyers as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables


def ticket_sales_facts(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Write the wide sales table, partitioned by ``sale_date``, and return it as stored. A rerun
    replaces the dates it computes and keeps all others."""
    use_utc(spark)
    t = Tables(spark, base)
    facts = ops.ticket_sales_facts(t.tickets, t.gatherings, t.account_changes)
    table = table or f"{new_run_dir(spark, 'lake')}/ticket_sales"
    # Brings rows of a date together before they are written; Spark splits dates that are too large for a task.
    lake.overwrite_partitions(facts.hint("rebalance", "sale_date"), table, ["sale_date"])
    return lake.read_partitioned(spark, table, facts.schema)


def referrer_ticket_attribution(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base)
    return ops.referrer_ticket_attribution(t.tickets, t.activity_docs)
