import datetime as dt
import os
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlake.sources import lake

SCHEMA = "id long, name string, age int, seen timestamp"


def at(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(table):
    """Every stored file with the time of its last change."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(table) for name in names}


def test_upsert_replaces_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path / "t")
    people = spark.range(200).select("id", F.lit("old").alias("name"), F.lit(1).alias("age"), F.lit(at(0)).cast("timestamp").alias("seen"))
    assert lake.upsert(spark, table, people, ["id"], ["seen"], buckets=16) == 200
    before = files(table)
    read = set(lake.read_lake(spark, table).inputFiles())
    assert lake.upsert(spark, table, spark.createDataFrame([(7, "new", 2, at(1)), (7, "older", 3, at(-1)), (999, "more", 4, None)], SCHEMA),
                       ["id"], ["seen"]) == 3
    assert before.items() <= files(table).items()
    assert len(read - set(lake.read_lake(spark, table).inputFiles())) in (1, 2)
    got = {r.id: r.name for r in lake.read_lake(spark, table).collect()}
    assert len(got) == 201 and got[7] == "new" and got[999] == "more" and got[8] == "old"


def test_overlapping_batches_write_only_what_changes(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "id long, name string, nick string, seen timestamp, tags array<string>"
    batch = spark.createDataFrame([(i, "a", None, at(0), ["x", None]) for i in range(50)]
                                  + [(None, "n", "m", None, None), (60, "b", "b", at(1), []), (60, "c", "c", at(1), []), (60, "d", "d", at(0), [])], schema)
    upsert = partial(lake.upsert, spark, table, keys=["id"], order=["seen"], overlapping=True)
    upsert(batch, buckets=16)
    live, stored = set(lake.read_lake(spark, table).inputFiles()), rows(lake.read_lake(spark, table))
    commits = len(os.listdir(f"{table}/_commits"))
    assert upsert(batch) == 54 and upsert(batch.where("id < 9").withColumn("seen", F.lit(at(-1)))) == 9
    assert set(lake.read_lake(spark, table).inputFiles()) == live and rows(lake.read_lake(spark, table)) == stored
    assert len(os.listdir(f"{table}/_commits")) > commits

    # Equal in ``seen``, these differ only in where their NULLs stand; the last one is new.
    changes = [(3, None, "a", at(0), ["x", None]), (4, "a", None, at(0), [None, "x"]), (99, "z", None, None, None)]
    assert upsert(batch.where("id IS NULL OR id NOT IN (3, 4)").union(spark.createDataFrame(changes, schema))) == 55
    expected = {r[0]: r for r in stored} | {r[0]: r for r in changes}
    assert rows(lake.read_lake(spark, table)) == sorted(expected.values(), key=repr)
    assert 1 <= len(live - set(lake.read_lake(spark, table).inputFiles())) <= 3


def test_ties_nulls_and_replays(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", 1, at(0)), (None, "x", 1, at(3)), (2, "b", None, None)], SCHEMA)
    second = spark.createDataFrame([(1, "a2", 1, at(0)), (None, "y", 1, at(2)), (2, "c", 1, None)], SCHEMA)
    lake.upsert(spark, table, first, ["id"], ["seen"])
    for _ in range(2):
        lake.upsert(spark, table, second, ["id"], ["seen"])
        assert rows(lake.read_lake(spark, table).select("id", "name")) == [(1, "a2"), (2, "c"), (None, "x")]


def test_columns_that_a_batch_lacks_keep_their_value(spark, tmp_path):
    table = str(tmp_path / "t")
    lake.upsert(spark, table, spark.createDataFrame([(1, "a", 10, at(0)), (2, "b", 20, at(9))], SCHEMA), ["id"], ["seen"])
    names = spark.createDataFrame([(1, None, at(1)), (2, "no", at(1)), (3, "c", at(1))], "id long, name string, seen timestamp")
    lake.upsert(spark, table, names, ["id"], ["seen"])
    assert rows(lake.read_lake(spark, table)) == [(1, None, 10, at(1)), (2, "b", 20, at(9)), (3, "c", None, at(1))]


def test_appends_add_files_and_skip_known_keys(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([(i, "a", i, at(i)) for i in range(50)] + [(None, "n", 1, at(1))], SCHEMA)
    assert lake.append_new(spark, table, first.union(first), ["id"]) == 102
    before, live = files(table), set(lake.read_lake(spark, table).inputFiles())
    assert lake.append_new(spark, table, first.union(spark.createDataFrame([(77, "b", 1, None)], SCHEMA)), ["id"]) == 52
    assert before.items() <= files(table).items()
    assert live < set(lake.read_lake(spark, table).inputFiles())
    assert rows(lake.read_lake(spark, table)) == rows(first.union(spark.createDataFrame([(77, "b", 1, None)], SCHEMA)))


def test_changed_rows_touch_only_their_buckets(spark, tmp_path):
    table = str(tmp_path / "t")
    lake.upsert(spark, table, spark.createDataFrame([(i, "a", i, at(i)) for i in range(40)], SCHEMA), ["id"], ["seen"], buckets=16)
    live = set(lake.read_lake(spark, table).inputFiles())

    def change(df):
        changed = F.when(F.col("id") == 3, None).otherwise((F.col("id") == 4) & (F.col("name") == "a"))
        return df.withColumn("_changed", changed).withColumn("name", F.when(F.col("id") == 4, "b").otherwise(F.col("name")))

    assert lake.change_rows(spark, table, ["id"], change) == 2
    assert len(live - set(lake.read_lake(spark, table).inputFiles())) <= 2
    got = {r.id: r.name for r in lake.read_lake(spark, table).collect()}
    assert 3 not in got and got[4] == "b" and len(got) == 39
    before = files(table)
    assert lake.change_rows(spark, table, ["id"], change) == 0 and files(table) == before


def test_changing_rows_counts_the_table_in_the_same_pass(spark, tmp_path):
    table, passes = str(tmp_path / "t"), []
    lake.upsert(spark, table, spark.createDataFrame([(i, None, i, None) for i in range(20)] + [(None, "a", 1, None)], SCHEMA), ["id"], ["seen"])

    def change(df):
        passes.append(df)
        return df.withColumn("_changed", F.when(F.coalesce("id", F.lit(0)) != 3, F.col("id").isNull() & (F.col("name") == "a"))).withColumn(
            "name", F.when(F.col("id").isNotNull(), F.col("name")))

    assert lake.change_rows(spark, table, ["id"], change, totals=True) == (21, 20, 2) and len(passes) == 2
    assert lake.change_rows(spark, table, ["id"], lambda df: change(df).fillna(False, ["_changed"]), totals=True) == (20, 20, 0) and len(passes) == 3
    assert lake.read_lake(spark, table).count() == 20
    assert lake.change_rows(spark, str(tmp_path / "none"), ["id"], change, totals=True) == (0, 0, 0)


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "t")
    assert lake.read_lake(spark, table) is None
    good = spark.createDataFrame([(1, "a", 1, at(0))], SCHEMA)
    lake.upsert(spark, table, good, ["id"], ["seen"])
    # The error is made on purpose for this test: it strikes while the new files are written.
    broken = good.select("id", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped")).cast("string")).alias("name"), "age", "seen")
    with pytest.raises(PySparkException):
        lake.upsert(spark, table, broken, ["id"], ["seen"])
    os.makedirs(f"{table}/write=9/bucket=0")
    assert rows(lake.read_lake(spark, table)) == rows(good)
    lake.upsert(spark, table, good.withColumn("name", F.lit("b")), ["id"], ["seen"])
    assert rows(lake.read_lake(spark, table).select("name")) == [("b",)]


def test_an_empty_first_batch_makes_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "t")
    assert lake.upsert(spark, table, spark.createDataFrame([], SCHEMA), ["id"], ["seen"]) == 0
    assert lake.read_lake(spark, table).count() == 0 and lake.read_lake(spark, table).columns == ["id", "name", "age", "seen"]
