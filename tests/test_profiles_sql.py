import re

import pytest
from helpers import assert_same_rows, duck
from eventlake.operators import profiles as ops
from eventlake.plans import federated, profiles


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_profiles_match_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    df = profiles.table_profiles(spark, base)
    assert assert_same_rows(df, duck(base), ops.TABLE_PROFILES_SQL) > 60


def test_exact_profiles_of_nulls_repeats_and_nested_columns(spark):
    rows = [("a", None, (1,)), ("A", 5, None), ("a ", 5, (None,)), ("", -7, (1,)), ("a", None, (1,)), (None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` string, n int, s struct<x:int>")
    got = [tuple(r)[1:] for r in ops.profile_table(df, "t").collect()]
    assert got == [("a.b", "string", 6, 1, 4, "", "a "), ("n", "int", 6, 3, 2, "-7", "5"), ("s", "struct<x:int>", 6, 2, None, None, None)]
    assert [tuple(r)[3:] for r in ops.profile_table(df.limit(0), "t").collect()] == [(0, 0, 0, None, None)] * 2 + [(0, 0, None, None, None)]
    assert [tuple(r)[3:] for r in ops.profile_table(df.select("s"), "t").collect()] == [(6, 2, None, None, None)]


def test_exact_profiles_sort_no_rows(spark, sf01):
    plan = profiles.table_profiles(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate(key=[]" in plan and not re.search(r"SortAggregate\(key=\[\w", plan)


def test_approx_profiles_bounds(spark, sf01):
    exact = {(r.table_name, r.column_name): r for r in profiles.table_profiles(spark, sf01).collect()}
    approx = profiles.approx_table_profiles(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.data_type, r.row_count, r.null_count, r.min_value, r.max_value) == (
            e.data_type, e.row_count, e.null_count, e.min_value, e.max_value)
        if e.distinct_count is None:
            assert r.approx_distinct is None
        elif e.distinct_count < 100:
            assert r.approx_distinct == e.distinct_count
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.1 * e.distinct_count


def test_approx_counts_of_few_values_are_exact(spark):
    rows = [("", None, True), ("a", None, False), ("", None, True), (None, None, None)]
    got = ops.approx_table_profiles({"t": spark.createDataFrame(rows, "s string, n decimal(5,2), b boolean")}).collect()
    assert [r.approx_distinct for r in got] == [2, 0, 2]
    empty = ops.approx_table_profiles({"t": spark.createDataFrame([], "s string")}).first()
    assert (empty.row_count, empty.approx_distinct, empty.min_value) == (0, 0, None)


def test_federated_sql_joins_all_sources(spark, sf01):
    rows = federated.federated_sql(spark, sf01).collect()
    assert rows and sum(r.events for r in rows) == spark.read.parquet(f"{sf01}/gatherings.parquet").count()
    custom = federated.federated_sql(
        spark, sf01, "SELECT COUNT(*) AS n FROM lake_users u JOIN accounts a ON a.id = u.id WHERE a.id > :lo",
        {"lo": 0}).first()
    assert custom.n > 0
