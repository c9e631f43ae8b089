"""Daily ingestion: incremental extracts landed in lake tables, a manifest and a gate."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.frames import latest_per_key
from eventlake.functions.time import as_date, day_start
from eventlake.operators import ingest as ops
from eventlake.session import new_run_dir, use_utc
from eventlake.sources import lake
from eventlake.sources.tables import Tables

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("table", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("status", T.StringType()),
])


class IngestionFailed(RuntimeError):
    """A load of the daily ingestion did not commit."""


def _tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def upsert_by_id(spark: SparkSession, extract: DataFrame, table: str) -> int:
    """Upsert an extract into a lake table by ``id``, the newer ``updated_at`` winning;
    returns the extract's row count. Extracts of consecutive days overlap."""
    return lake.upsert(spark, table, extract, ["id"], ["updated_at"], overlapping=True)


def append_documents(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Append flat activity rows, never storing an ``_id`` twice; returns the load's row count."""
    return lake.append_new(spark, table, rows, ["_id"])


def ingest_events_incremental(spark: SparkSession, base: str, ds=ops.DEFAULT_DS,
                              table: str | None = None) -> DataFrame:
    """Extract events changed since the day before ``ds``, upsert them into the lake table
    ``events`` and return the extract."""
    t = _tables(spark, base)
    extract = ops.ingest_events(t.gatherings, t.accounts, ds)
    table = table or f"{new_run_dir(spark, 'lake')}/events"
    count = upsert_by_id(spark, extract, table)
    log.info("events extract for %s: %d rows", ds, count)
    return extract


def ingest_users_incremental(spark: SparkSession, base: str, ds=ops.DEFAULT_DS,
                             table: str | None = None) -> DataFrame:
    """Extract users changed since the day before ``ds``, upsert them into the lake table
    ``users`` and return the extract."""
    extract = ops.ingest_users(_tables(spark, base).accounts, ds)
    table = table or f"{new_run_dir(spark, 'lake')}/users"
    count = upsert_by_id(spark, extract, table)
    log.info("users extract for %s: %d rows", ds, count)
    return extract


def ingest_activity_documents(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Flatten the activity documents, append them to ``analytics_events`` without storing
    an ``_id`` twice, and return the table as stored."""
    rows = ops.flatten_activity(_tables(spark, base).activity_docs)
    table = table or f"{new_run_dir(spark, 'lake')}/analytics_events"
    append_documents(spark, rows, table)
    return lake.read_lake(spark, table)


def lake_users_after_daily_runs(spark: SparkSession, base: str, first="2024-01-02", last="2024-04-01",
                                reruns=("2024-02-15", "2024-03-31"), table: str | None = None) -> DataFrame:
    """Run the daily user extract and its upsert for every day from ``first`` to ``last``
    in order, then the ``reruns``, all into one lake table; return the table.

    Extracts have no upper bound, so that of the earliest day holds the rows of all others. It is
    read from the source once and kept on the executors' disks until the last run has ended."""
    accounts = _tables(spark, base).accounts
    table = table or f"{new_run_dir(spark, 'lake')}/users"
    d0, d1 = as_date(first), as_date(last)
    days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)] + [as_date(d) for d in reruns]
    changed = ops.ingest_users(accounts, min(days, default=d0)).persist(StorageLevel.DISK_ONLY)
    try:
        for ds in days:
            upsert_by_id(spark, ops.ingest_users(changed, ds), table)
    finally:
        changed.unpersist()
    return lake.read_lake(spark, table)


def _loads(spark: SparkSession, base: str, ds, root: str) -> list[tuple[str, Callable[[], int]]]:
    """The three loads of a run date; each lands its extract in the lake and returns its row count."""
    t = _tables(spark, base)
    return [
        ("events", lambda: upsert_by_id(spark, ops.ingest_events(t.gatherings, t.accounts, ds), f"{root}/events")),
        ("users", lambda: upsert_by_id(spark, ops.ingest_users(t.accounts, ds), f"{root}/users")),
        ("analytics_events", lambda: append_documents(
            spark, ops.flatten_activity(t.activity_docs.where(F.col("timestamp") >= day_start(ops.lower_bound(ds)))),
            f"{root}/analytics_events")),
    ]


def _attempt(load: tuple[str, Callable]) -> tuple:
    """(table, result, status) of a load; a failure is logged and leaves no result."""
    name, run = load
    try:
        return name, run(), "success"
    except Exception:
        log.exception("load %s failed", name)
        return name, None, "failed"


def _run_together(loads: list[tuple[str, Callable]]) -> list[tuple]:
    """Independent Spark jobs, submitted together so that the scheduler runs them side by side."""
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        return list(pool.map(_attempt, loads))


def _store_manifest(spark: SparkSession, root: str, rows: list[tuple]) -> DataFrame:
    """Store manifest rows (run_date, table, record_count, status) as one run; runs sort by their start."""
    manifest = ops.manifest_verdicts(spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1))
    path = f"{root}/_manifests/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    manifest.write.mode("errorifexists").parquet(path)
    return spark.read.schema(manifest.schema).parquet(path)


def manifest_history(spark: SparkSession, root: str, first, last) -> DataFrame:
    """The stored manifest rows of every run date in a range, failed and empty loads included. A date
    that ran more than once shows its latest run."""
    schema = "run_date date, `table` string, record_count bigint, status string, verdict string, run string"
    stored = spark.read.schema(schema).parquet(f"{root}/_manifests").where(F.col("run_date").between(as_date(first), as_date(last)))
    return latest_per_key(stored, ["run_date", "table"], ["run"]).drop("run")


def daily_ingestion(spark: SparkSession, base: str, ds=ops.DEFAULT_DS, lake_root: str | None = None) -> DataFrame:
    """The daily ingestion job for ``ds``.

    Loads events and users (keyed upserts) and activity documents since the lower bound
    (de-duplicated append) as three concurrent Spark jobs, writes a manifest row per load
    with its row count, status and verdict, then fails if a load failed and warns for each
    empty one. Returns the manifest as stored.
    """
    root = lake_root or new_run_dir(spark, "lake")
    results = _run_together(_loads(spark, base, ds, root))
    stored = _store_manifest(spark, root, [(as_date(ds), *result) for result in results]).drop("run_date")
    validate_ingestion(stored, ds)
    return stored


def backfill_ingestion(spark: SparkSession, base: str, first, last, lake_root: str) -> None:
    """The daily ingestion of every run date from ``first`` to ``last``, over sources as they are now.

    Extracts have no upper bound, so that of the first date holds those of all later ones: each
    table is loaded once, and one more aggregation says how many rows each date's extract has. The
    manifest gets the rows of every date. A load that fails does so for all dates and stops nothing.
    """
    t, first, last = _tables(spark, base), as_date(first), as_date(last)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    times = {"events": lambda: t.gatherings.select("updated_at"), "users": lambda: t.accounts.select("updated_at"),
             "analytics_events": lambda: t.activity_docs.groupBy("_id").agg(F.max("timestamp").alias("updated_at"))}

    def counted(name: str, load: Callable[[], int]) -> dict[dt.date, int]:
        load()
        # The last run date whose extract still holds a row; all dates before it hold it as well.
        seen = F.least(F.date_add(F.to_date("updated_at"), 1), F.lit(last)).alias("until")
        until = dict(map(tuple, times[name]().where(F.col("updated_at") >= day_start(ops.lower_bound(first))).groupBy(seen).count().collect()))
        return {ds: sum(n for day, n in until.items() if day >= ds) for ds in dates}

    results = _run_together([(name, partial(counted, name, load)) for name, load in _loads(spark, base, first, lake_root)])
    _store_manifest(spark, lake_root, [(ds, name, counts and counts[ds], status) for ds in dates for name, counts, status in results])


def ingestion_manifest_history(spark: SparkSession, base: str, first="2024-01-01", last="2024-04-02",
                               lake_root: str | None = None) -> DataFrame:
    """Ingest every run date of a range into the lake and return the stored manifests."""
    root = lake_root or new_run_dir(spark, "lake")
    backfill_ingestion(spark, base, first, last, root)
    return manifest_history(spark, root, first, last)


def validate_ingestion(manifest: DataFrame, ds=None) -> None:
    """The ingestion gate: warn for every empty load and raise ``IngestionFailed`` when any
    load failed. ``manifest`` holds one row per load with its ``verdict`` (a few rows)."""
    verdicts = {r["table"]: r["verdict"] for r in manifest.select("table", "verdict").collect()}
    for name, verdict in verdicts.items():
        if verdict == "empty":
            log.warning("load %s for %s landed no rows", name, ds)
    failed = [n for n, v in verdicts.items() if v == "failed"]
    if failed:
        raise IngestionFailed(f"loads failed for {ds}: {', '.join(failed)}")
