"""Recovery of rejected records; the payloads are made up for the test."""

import pytest
from helpers import assert_same_rows, duck

from eventlake.plans import recovery
from eventlake.sources import lake


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(recovery.recover_rejected_records(spark, base), duck(base), recovery.RECOVER_REJECTED_RECORDS_SQL) > 0


def test_former_names_are_understood_and_a_rerun_lands_nothing_twice(spark, tmp_path):
    time = "2024-01-01T00:00:00Z"
    values = [f'{{"id": 1, "updatedAt": "{time}"}}', f'{{"id": 2, "updated_at": null, "updatedAt": "{time}"}}',
              f'{{"id": 3, "updatedat": "{time}"}}', '{"id": 4, "updatedAt": 5}', f'{{"id": "5", "updatedAt": "{time}"}}',
              f'{{"id": 6, "updated_at": "soon", "updatedAt": "{time}"}}', "{", f'{{"id": 8, "updated_at": "{time}"}}']
    rows = [("users", 0, i, None, v, None) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows * 2, "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")
    for _ in range(2):
        got = {r.offset: (r.old_verdict, r.new_verdict) for r in recovery.recover(spark, records, str(tmp_path)).collect()}
        assert got == {0: ("missing_field", "ok"), 1: ("missing_field", "ok"), 2: ("missing_field", "missing_field"),
                       3: ("missing_field", "bad_type"), 4: ("missing_field", "bad_type"), 5: ("bad_type", "bad_type"), 6: ("malformed", "malformed")}
        assert sorted(r.id for r in lake.read_lake(spark, f"{tmp_path}/users").collect()) == [1, 2]
        assert sorted(r.offset for r in lake.read_lake(spark, f"{tmp_path}/quarantine").collect()) == [2, 3, 4, 5, 6]
