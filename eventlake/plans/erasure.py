"""Carrying account deletions through the lake."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.keys import user_key
from eventlake.operators import changes as change_ops
from eventlake.operators import ingest as ingest_ops
from eventlake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables


def load_lake(spark: SparkSession, base: str, root: str) -> None:
    """The five lake tables that name accounts, filled from the sources as a whole."""
    t, first_day = Tables(spark, base), "1900-01-02"
    lake.upsert(spark, f"{root}/users", t.accounts, ["id"], ["updated_at"])
    lake.upsert(spark, f"{root}/events", ingest_ops.ingest_events(t.gatherings, t.accounts, first_day), ["id"], ["updated_at"])
    lake.append_new(spark, f"{root}/tickets", t.tickets, ["id"])
    lake.append_new(spark, f"{root}/registrations", t.registrations, ["id"])
    lake.append_new(spark, f"{root}/analytics_events", ingest_ops.flatten_activity(t.activity_docs), ["_id"])


def erase_accounts(spark: SparkSession, erased: DataFrame, root: str) -> DataFrame:
    """Remove accounts (``id``) from the lake's users and clear every reference to them in its events,
    tickets, registrations and activity; returns per table its rows before and after and the rows
    changed. All other rows and values stay, as do the files of buckets without such a row, so a
    second run with the same accounts changes nothing."""
    ensure_checkpoint_dir(spark)
    gone = erased.select(F.col("id").alias("_erased")).where("_erased IS NOT NULL").distinct().checkpoint()

    def removed(rows: DataFrame) -> DataFrame:
        return rows.join(gone, F.col("id") == F.col("_erased"), "left").withColumn(
            "_changed", F.when(F.col("_erased").isNull(), F.lit(False))).drop("_erased")

    def unlinked(account: Column, cleared: list[str], rows: DataFrame) -> DataFrame:
        found = rows.join(gone, account == F.col("_erased"), "left").withColumn("_changed", F.col("_erased").isNotNull())
        return found.select(*[F.when(~F.col("_changed"), F.col(c)).alias(c) if c in cleared else c for c in rows.columns], "_changed")

    changes = {
        "users": ("id", removed),
        "events": ("id", partial(unlinked, F.col("creator_id"), ["creator_id", "creator_name"])),
        "tickets": ("id", partial(unlinked, F.col("user_id"), ["user_id"])),
        "registrations": ("id", partial(unlinked, F.col("user_id"), ["user_id"])),
        "analytics_events": ("_id", partial(unlinked, user_key("user_id"), ["user_id"])),
    }
    report = [(name, *lake.change_rows(spark, f"{root}/{name}", [key], change, totals=True)) for name, (key, change) in changes.items()]
    return spark.createDataFrame(report, "`table` string, rows_before bigint, rows_after bigint, changed_rows bigint")


def erase_deleted_accounts(spark: SparkSession, base: str, lake_root: str | None = None) -> DataFrame:
    """Erase from the lake the accounts whose latest change in the log is a deletion. A new lake is
    filled first; accounts inserted again after their deletion stay."""
    use_utc(spark)
    root = lake_root or new_run_dir(spark, "lake")
    if not lake.exists(spark, root):
        load_lake(spark, base, root)
    return erase_accounts(spark, change_ops.change_state(Tables(spark, base).account_changes).where("deleted"), root)


# What erase_deleted_accounts returns for a new lake.
ERASE_DELETED_ACCOUNTS_SQL = """
WITH d AS (SELECT id, arg_max(op, lsn) AS op FROM account_changes GROUP BY id),
e AS (SELECT id FROM d WHERE op = 'd'),
t AS (SELECT 'users' AS "table", id IN (FROM e) AS hit FROM accounts
      UNION ALL SELECT 'events', creator_id IN (FROM e) FROM gatherings
      UNION ALL SELECT 'tickets', user_id IN (FROM e) FROM tickets
      UNION ALL SELECT 'registrations', user_id IN (FROM e) FROM registrations
      UNION ALL SELECT 'analytics_events', user_id IN (SELECT 'usr_' || id FROM e)
                FROM (SELECT DISTINCT _id, user_id FROM activity_docs))
SELECT "table", COUNT(*) AS rows_before,
       COUNT(*) - CASE "table" WHEN 'users' THEN COUNT(*) FILTER (WHERE hit) ELSE 0 END AS rows_after,
       COUNT(*) FILTER (WHERE hit) AS changed_rows
FROM t GROUP BY 1
"""
