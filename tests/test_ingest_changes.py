import os
import shutil
from functools import partial

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from eventlake.functions.frames import latest_per_key
from eventlake.operators import changes as change_ops
from eventlake.operators import ingest as ingest_ops
from eventlake.plans import changes, ingest
from eventlake.sources import lake
from eventlake.sources.tables import Tables


@pytest.mark.parametrize("name", ["ingest_events_incremental", "ingest_users_incremental",
                                  "ingest_activity_documents", "daily_ingestion", "ingestion_manifest_history"])
def test_ingest_matches_sql(spark, sf01, name):
    df = getattr(ingest, name)(spark, sf01)
    assert assert_same_rows(df, duck(sf01), getattr(ingest_ops, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", ["apply_account_changes", "accounts_as_of", "account_change_history"])
@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_changes_match_sql(spark, request, sf, name):
    base = request.getfixturevalue(sf)
    df = getattr(changes, name)(spark, base)
    assert assert_same_rows(df, duck(base), getattr(change_ops, f"{name.upper()}_SQL")) > 0


def test_lake_users_after_daily_runs(spark, sf001, tmp_path):
    table = str(tmp_path / "users")
    out = ingest.lake_users_after_daily_runs(spark, sf001, table=table)
    assert assert_same_rows(out, duck(sf001), ingest_ops.LAKE_USERS_AFTER_DAILY_RUNS_SQL) > 0
    assert out.groupBy("id").count().where("count > 1").count() == 0
    # Later extracts repeat rows of the first: all 93 runs are committed, but only the first writes rows.
    assert len([c for c in os.listdir(f"{table}/_commits") if c.startswith("c")]) == 93
    assert [f for f in os.listdir(table) if f.startswith("write=")] == ["write=1"]


def test_daily_runs_read_their_source_once(spark, sf001, tmp_path, monkeypatch):
    upsert, kept = ingest.upsert_by_id, []

    def noted(session, extract, table):
        kept.append("InMemoryRelation" in extract._jdf.queryExecution().withCachedData().toString())
        return upsert(session, extract, table)

    monkeypatch.setattr(ingest, "upsert_by_id", noted)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    out = ingest.lake_users_after_daily_runs(spark, sf001, "2024-02-02", "2024-02-03", reruns=["2024-01-20"], table=str(tmp_path / "users"))
    assert kept == [True] * 3 and spark.sparkContext._jsc.getPersistentRDDs().size() <= before
    # The rerun of an earlier day brings rows that the first runs did not have.
    expected = ingest_ops.ingest_users(Tables(spark, sf001).accounts, "2024-01-20")
    assert sorted(out.collect()) == sorted(expected.collect()) and out.where("updated_at < '2024-02-01'").count() > 0


def test_rerun_leaves_lake_tables_unchanged(spark, sf01, tmp_path):
    root = str(tmp_path / "lake")
    ingest.daily_ingestion(spark, sf01, lake_root=root)
    first = {t: lake.read_lake(spark, f"{root}/{t}").collect() for t in ["events", "users", "analytics_events"]}
    manifest = ingest.daily_ingestion(spark, sf01, lake_root=root)
    for t, rows in first.items():
        again = lake.read_lake(spark, f"{root}/{t}").collect()
        assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr), t
    assert {r.verdict for r in manifest.collect()} == {"ok"}


def test_failed_load_fails_after_manifest(spark, sf001, tmp_path):
    some = tmp_path / "some"
    some.mkdir()
    for name in ["gatherings", "accounts"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), some / f"{name}.parquet")
    root = str(tmp_path / "lake")
    with pytest.raises(ingest.IngestionFailed):
        ingest.daily_ingestion(spark, str(some), lake_root=root)
    stored = ingest.manifest_history(spark, root, "2024-02-15", "2024-02-15").collect()
    verdicts = {r.table: (r.status, r.verdict) for r in stored}
    assert verdicts["analytics_events"] == ("failed", "failed")
    assert verdicts["events"][0] == "success"


def test_manifest_verdicts(spark):
    rows = [("a", 3, "success"), ("b", 0, "success"), ("c", None, "failed"), ("d", 5, None)]
    df = spark.createDataFrame(rows, "table string, record_count long, status string")
    got = {r.table: r.verdict for r in ingest_ops.manifest_verdicts(df).collect()}
    assert got == {"a": "ok", "b": "empty", "c": "failed", "d": "failed"}


def test_history_shows_the_latest_run_of_each_date(spark, sf001, tmp_path):
    some, root = tmp_path / "some", str(tmp_path / "lake")
    some.mkdir()
    for name in ["gatherings", "accounts"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), some / f"{name}.parquet")
    ingest.backfill_ingestion(spark, str(some), "2024-02-01", "2024-02-03", root)      # no documents
    ingest.daily_ingestion(spark, sf001, "2024-02-02", root)
    with pytest.raises(ingest.IngestionFailed):
        ingest.daily_ingestion(spark, str(some), "2024-02-04", root)
    ingest.daily_ingestion(spark, sf001, "2029-01-01", root)                                # nothing that late
    got = {(str(r.run_date), r.table): r for r in ingest.manifest_history(spark, root, "2024-02-01", "2029-01-01").collect()}
    assert len(got) == 15
    verdicts = [got[day, "analytics_events"].verdict for day in ("2024-02-01", "2024-02-02", "2024-02-03", "2024-02-04", "2029-01-01")]
    assert verdicts == ["failed", "ok", "failed", "failed", "empty"]
    assert {got[day, "users"].verdict for day in ("2024-02-01", "2024-02-02", "2024-02-04")} == {"ok"}
    assert got["2024-02-02", "users"].record_count == ingest_ops.ingest_users(Tables(spark, sf001).accounts, "2024-02-02").count()
    assert ingest.manifest_history(spark, root, "2024-02-02", "2024-02-03").count() == 6


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_backfill_equals_daily_runs(spark, request, sf, tmp_path):
    base = request.getfixturevalue(sf)
    days, roots = ("2024-03-30", "2024-03-31", "2024-04-01"), [str(tmp_path / name) for name in ("daily", "backfill")]
    for ds in days:
        ingest.daily_ingestion(spark, base, ds, roots[0])
    ingest.backfill_ingestion(spark, base, days[0], days[-1], roots[1])
    for read in (lambda root: ingest.manifest_history(spark, root, days[0], days[-1]),
                 *[partial(lake_table, spark, name) for name in ("events", "users", "analytics_events")]):
        assert _rows(read(roots[0])) == _rows(read(roots[1]))


def lake_table(spark, name, root):
    return lake.read_lake(spark, f"{root}/{name}")


def test_activity_append_ignores_redeliveries(spark, sf001, tmp_path):
    table = str(tmp_path / "docs")
    docs = Tables(spark, sf001).activity_docs
    rows = ingest_ops.flatten_activity(docs)
    ingest.append_documents(spark, rows, table)
    ingest.append_documents(spark, ingest_ops.flatten_activity(docs.unionByName(docs)), table)
    stored = lake.read_lake(spark, table)
    assert stored.count() == docs.select("_id").distinct().count()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_ignore_order_replays_and_batches(spark, sf01):
    log = Tables(spark, sf01).account_changes
    expected = _rows(change_ops.apply_account_changes(log))
    shuffled = log.unionByName(log.sample(fraction=0.3, seed=7)).orderBy(F.rand(3))
    assert _rows(change_ops.apply_account_changes(shuffled)) == expected
    batches = [log.where(F.col("lsn") % 3 == i) for i in (2, 0, 1)]
    states = [change_ops.change_state(b) for b in batches]
    merged = latest_per_key(states[0].unionByName(states[1]).unionByName(states[2]), ["id"], ["last_lsn"])
    assert _rows(change_ops.live_rows(merged)) == expected


def test_as_of_after_last_commit_equals_current(spark, sf01):
    log = Tables(spark, sf01).account_changes
    assert _rows(change_ops.accounts_as_of(log, "2099-01-01")) == _rows(change_ops.apply_account_changes(log))


def test_gate_warns_for_empty_loads_and_raises_for_failed_ones(spark, caplog):
    schema = "table string, verdict string"
    ok = spark.createDataFrame([("events", "ok"), ("users", "empty")], schema)
    with caplog.at_level("WARNING"):
        ingest.validate_ingestion(ok, "2024-02-15")
    assert any("users" in r.getMessage() for r in caplog.records)
    failed = spark.createDataFrame([("events", "ok"), ("analytics_events", "failed")], schema)
    with pytest.raises(ingest.IngestionFailed, match="analytics_events"):
        ingest.validate_ingestion(failed, "2024-02-15")
