"""Incremental extracts of the operational tables and flattening of activity documents.

Extracts use a lower bound only (rows updated since the day before the run date), so
consecutive runs overlap; the lake writers make the overlap harmless by upserting on key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.time import as_date, day_start

DEFAULT_DS = "2024-02-15"
USER_COLUMNS = ["id", "email", "name", "avatar", "role", "bio", "phone", "created_at", "updated_at"]
ACTIVITY_COLUMNS = ["_id", "event_id", "action", "user_id", "timestamp", "page", "referrer", "device", "session_id"]


def lower_bound(ds) -> dt.date:
    """Extracts take rows changed since 00:00 UTC of the day before the run date."""
    return as_date(ds) - dt.timedelta(days=1)


def ingest_events(gatherings: DataFrame, accounts: DataFrame, ds=DEFAULT_DS) -> DataFrame:
    """Events changed since the day before ``ds`` with all their columns plus the
    creator's name (NULL when the creator is missing, unknown or unnamed)."""
    changed = gatherings.where(F.col("updated_at") >= day_start(lower_bound(ds)))
    names = accounts.select(F.col("id").alias("creator_id"), F.col("name").alias("creator_name"))
    return changed.join(names, "creator_id", "left").select(*schemas.GATHERINGS.fieldNames(), "creator_name")


def ingest_users(accounts: DataFrame, ds=DEFAULT_DS) -> DataFrame:
    """Users changed since the day before ``ds``, all nine columns as stored (no masking)."""
    return accounts.where(F.col("updated_at") >= day_start(lower_bound(ds))).select(*USER_COLUMNS)


def flatten_activity(documents: DataFrame) -> DataFrame:
    """Nested activity documents as typed flat rows, each ``_id`` once."""
    return documents.dropDuplicates(["_id"]).select(
        "_id", "event_id", "action", "user_id", "timestamp",
        *[F.col(f"metadata.{f}").alias(f) for f in ["page", "referrer", "device", "session_id"]])


def manifest_verdicts(manifest: DataFrame) -> DataFrame:
    """Add ``verdict`` to ingestion manifest rows: failed when the load did not succeed,
    empty when it landed no rows, else ok."""
    return manifest.withColumn(
        "verdict",
        F.when(~F.col("status").eqNullSafe("success"), "failed")
        .when(F.col("record_count") == 0, "empty").otherwise("ok"))


# What ingest_events_incremental returns for ds 2024-02-15.
INGEST_EVENTS_INCREMENTAL_SQL = """
SELECT g.id, g.workspace_id, g.title, g.description, g.location,
       timezone('UTC', g.start_time) AS start_time, timezone('UTC', g.end_time) AS end_time,
       g.status, g.max_attendees, g.current_attendees, g.price, g.currency, g.is_public, g.creator_id,
       timezone('UTC', g.created_at) AS created_at, timezone('UTC', g.updated_at) AS updated_at,
       a.name AS creator_name
FROM gatherings g LEFT JOIN accounts a ON a.id = g.creator_id
WHERE g.updated_at >= TIMESTAMPTZ '2024-02-14 00:00:00+00'
"""

# What ingest_users_incremental returns for ds 2024-02-15.
INGEST_USERS_INCREMENTAL_SQL = """
SELECT id, email, name, avatar, role, bio, phone,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM accounts WHERE updated_at >= TIMESTAMPTZ '2024-02-14 00:00:00+00'
"""

# What ingest_activity_documents returns.
INGEST_ACTIVITY_DOCUMENTS_SQL = """
SELECT DISTINCT _id, event_id, action, user_id, timezone('UTC', timestamp) AS timestamp,
       metadata.page AS page, metadata.referrer AS referrer, metadata.device AS device,
       metadata.session_id AS session_id
FROM activity_docs
"""

# What lake_users_after_daily_runs returns: every account changed since 2024-01-01.
LAKE_USERS_AFTER_DAILY_RUNS_SQL = """
SELECT id, email, name, avatar, role, bio, phone,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM accounts WHERE updated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

# What daily_ingestion returns for ds 2024-02-15: one manifest row per load.
DAILY_INGESTION_SQL = """
WITH m AS (
  SELECT 'events' AS "table", COUNT(*) AS record_count FROM gatherings
   WHERE updated_at >= TIMESTAMPTZ '2024-02-14 00:00:00+00'
  UNION ALL
  SELECT 'users', COUNT(*) FROM accounts WHERE updated_at >= TIMESTAMPTZ '2024-02-14 00:00:00+00'
  UNION ALL
  SELECT 'analytics_events', COUNT(DISTINCT _id) FROM activity_docs
   WHERE timestamp >= TIMESTAMPTZ '2024-02-14 00:00:00+00')
SELECT "table", record_count, 'success' AS status, CASE WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM m
"""

# What ingestion_manifest_history returns for run dates 2024-01-01 to 2024-04-02.
INGESTION_MANIFEST_HISTORY_SQL = """
WITH runs AS (SELECT CAST(d AS DATE) AS run_date, CAST(d AS DATE) - 1 AS since
              FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-02', INTERVAL 1 DAY) s(d)),
rows AS (SELECT 'events' AS "table", CAST(updated_at AS DATE) AS day FROM gatherings
         UNION ALL SELECT 'users', CAST(updated_at AS DATE) FROM accounts
         UNION ALL SELECT 'analytics_events', day FROM (SELECT DISTINCT _id, CAST(timestamp AS DATE) AS day FROM activity_docs)),
m AS (SELECT run_date, "table", (SELECT COUNT(*) FROM rows x WHERE x."table" = t."table" AND x.day >= since) AS record_count
      FROM runs, (SELECT DISTINCT "table" FROM rows) t)
SELECT run_date, "table", record_count, 'success' AS status, CASE WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM m
"""
