"""Cross-source SQL: operational tables, lake tables and documents queried together.

Every source is registered as a temporary view in one session, so a single Spark SQL
statement can join a JDBC table, a Parquet lake table and a document collection; filters
and projections still reach each source's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import ingest as ingest_ops
from eventlake.plans.ingest import upsert_by_id
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables, register_views

OPERATIONAL = ["gatherings", "accounts", "tickets", "registrations", "ledger"]

# Per workspace: events, their ticket revenue, page views of their pages in the document
# collection, and how many of their organizers the lake's users table knows.
WORKSPACE_ACTIVITY_SQL = """
WITH sales AS (SELECT event_id, COUNT(*) AS tickets, SUM(price) AS revenue FROM tickets GROUP BY event_id),
views AS (SELECT event_id, COUNT(DISTINCT _id) AS page_views FROM activity_docs
          WHERE action = 'page_view' GROUP BY event_id)
SELECT g.workspace_id,
       COUNT(*) AS events,
       COALESCE(SUM(s.tickets), 0) AS tickets_sold,
       COALESCE(SUM(s.revenue), 0) AS ticket_revenue,
       COALESCE(SUM(v.page_views), 0) AS page_views,
       COUNT(DISTINCT u.id) AS organizers_in_lake
FROM gatherings g
LEFT JOIN sales s ON s.event_id = g.id
LEFT JOIN views v ON v.event_id = concat('evt_', CAST(g.id AS STRING))
LEFT JOIN lake_users u ON u.id = g.creator_id
GROUP BY g.workspace_id
"""


def federated_query(spark: SparkSession, sources: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Register every source under its name and run ``sql`` (with named ``args``) over them."""
    use_utc(spark)
    register_views(spark, sources)
    return spark.sql(sql, args=args or {})


def federated_sql(spark: SparkSession, base: str, sql: str = WORKSPACE_ACTIVITY_SQL, args: dict | None = None,
                  lake_root: str | None = None) -> DataFrame:
    """Land the users extract in the lake, then run ``sql`` over the operational tables,
    the activity documents and the lake's ``lake_users`` side by side."""
    t = Tables(spark, base)
    table = f"{lake_root or new_run_dir(spark, 'lake')}/users"
    upsert_by_id(spark, t.accounts.select(*ingest_ops.USER_COLUMNS), table)
    sources = {name: getattr(t, name) for name in OPERATIONAL}
    sources["activity_docs"] = t.activity_docs
    sources["lake_users"] = lake.read_lake(spark, table)
    return federated_query(spark, sources, sql, args)
