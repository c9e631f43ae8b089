import pytest
from helpers import assert_same_rows, duck

from eventlake.operators import changes as change_ops
from eventlake.plans import erasure
from eventlake.sources import lake
from eventlake.sources.tables import Tables

TABLES = {"users": "id", "events": "id", "tickets": "id", "registrations": "id", "analytics_events": "_id"}


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_report_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(erasure.erase_deleted_accounts(spark, base), duck(base), erasure.ERASE_DELETED_ACCOUNTS_SQL) == 5


def test_only_erased_accounts_disappear_and_a_second_run_changes_nothing(spark, sf01, tmp_path):
    root = str(tmp_path / "lake")
    erasure.load_lake(spark, sf01, root)
    before = {name: {r[key]: r.asDict() for r in lake.read_lake(spark, f"{root}/{name}").collect()} for name, key in TABLES.items()}
    first = {r.table: r for r in erasure.erase_deleted_accounts(spark, sf01, root).collect()}
    gone = {r.id for r in change_ops.change_state(Tables(spark, sf01).account_changes).where("deleted").collect()}
    for name, key in TABLES.items():
        after = {r[key]: r.asDict() for r in lake.read_lake(spark, f"{root}/{name}").collect()}
        account = "id" if name == "users" else "creator_id" if name == "events" else "user_id"
        hit = {k for k, r in before[name].items() if r[account] in gone | {f"usr_{i}" for i in gone}}
        assert first[name].changed_rows == len(hit) > 0
        cleared = {account: None} | ({"creator_name": None} if name == "events" else {})
        assert after == {k: r | cleared if k in hit else r for k, r in before[name].items() if name != "users" or k not in hit}
    files = {name: set(lake.read_lake(spark, f"{root}/{name}").inputFiles()) for name in TABLES}
    second = erasure.erase_deleted_accounts(spark, sf01, root).collect()
    assert {r.changed_rows for r in second} == {0} and all(r.rows_before == r.rows_after for r in second)
    assert files == {name: set(lake.read_lake(spark, f"{root}/{name}").inputFiles()) for name in TABLES}
