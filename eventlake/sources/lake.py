"""Lake tables on shared storage: keyed upserts, de-duplicated appends and partition refresh.

The rows of a keyed table are dealt into buckets by a hash of their key, and every write puts its
rows into a new folder ``<table>/write=<n>/bucket=<b>/``. An upsert reads and replaces only the
buckets that its batch touches; an append only adds files. Nothing is changed in place. A small
commit file lists the folders that make up the table, so a write counts wholly or not at all, a
failed one leaves the table as it was, and of two writers at the same time one fails. Old folders
stay; their retention is left to operations.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets of a new table; choose more for large tables, so that a bucket stays near a gigabyte.
BUCKETS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file; fails if it is there already."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    stream.write(bytearray(content))
    stream.close()


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the entries of a folder that are named ``<prefix><number>``."""
    fs, jpath = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]


def _commit(spark: SparkSession, table: str) -> dict | None:
    """What the newest commit says: number of buckets, schema, and the writes that hold each bucket."""
    numbers = _numbers(spark, f"{table}/_commits", "c")
    if not numbers:
        return None
    fs, jpath = _fs(spark, f"{table}/_commits/c{max(numbers)}")
    stream = fs.open(jpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, table: str, commit: dict, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a table, or of some of its buckets."""
    schema = T.StructType.fromJson(commit["schema"])
    paths = [f"{table}/write={w}/bucket={b}" for b, writes in commit["writes"].items()
             if buckets is None or int(b) in buckets for w in writes]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _next(spark: SparkSession, table: str) -> int:
    """The number of the next write, above those of all folders and commits."""
    return max([*_numbers(spark, table, "write="), *_numbers(spark, f"{table}/_commits", "c"), 0]) + 1


def _write(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], commit: dict, replaced: list[int]) -> None:
    """Write rows into a new folder and commit it: in place of the replaced buckets, beside all others.
    Rows that do not know their bucket yet are brought together by it first."""
    number = _next(spark, table)
    folder = f"{table}/write={number}"
    if "bucket" not in rows.columns:
        rows = rows.withColumn("bucket", _bucket(keys, commit["buckets"])).hint("rebalance", "bucket")
    rows.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    writes = {b: w for b, w in commit["writes"].items() if int(b) not in replaced}
    for b in _numbers(spark, folder, "bucket="):
        writes[str(b)] = [*writes.get(str(b), []), number]
    touch(spark, f"{table}/_commits/c{number}", json.dumps(commit | {"writes": writes}).encode())


def _touched(rows: DataFrame, keys: list[str], commit: dict) -> dict[int, int]:
    """How many rows fall into each bucket (at most one entry per bucket)."""
    return dict(map(tuple, rows.groupBy(_bucket(keys, commit["buckets"])).count().collect()))


def read_lake(spark: SparkSession, table: str) -> DataFrame | None:
    """A keyed lake table as last committed, or None if there is none."""
    commit = _commit(spark, table)
    return None if commit is None else _read(spark, table, commit)


def _together(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming rows, told apart by ``_incoming`` (0 or 1)."""
    return stored.withColumn("_incoming", F.lit(0)).unionByName(incoming.withColumn("_incoming", F.lit(1)), allowMissingColumns=True)


def _merged(stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[str], buckets: int) -> DataFrame:
    """One row per key: its greatest row under ``order`` (NULL lowest), incoming before stored ones.
    Columns that the incoming rows lack keep their stored value. Rows are shuffled once, by bucket."""
    carried = [c for c in incoming.columns if c not in keys]
    kept = [c for c in stored.columns if c not in keys and c not in carried]
    rows = _together(stored, incoming)
    best = F.max_by(F.struct(*carried), F.struct(*order, "_incoming")).alias("_best")
    before = F.any_value(F.when(F.col("_incoming") == 0, F.struct(F.lit(1).alias("_"), *kept)), ignoreNulls=True).alias("_before")
    return rows.withColumn("bucket", _bucket(keys, buckets)).repartition("bucket").groupBy("bucket", *keys).agg(best, before).select(
        "bucket", *[F.col(c if c in keys else f"_best.{c}" if c in carried else f"_before.{c}").alias(c) for c in stored.columns])


def _compared(stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[str], buckets: int) -> DataFrame:
    """Per bucket, how many rows come in and how many keys are new or would get another row.

    A stored row stays if it is greater under ``order`` than all incoming ones of its key, or equal
    to one of the greatest. Plain columns are compared by a 64-bit hash among rows of the same key
    and order, so that whole rows are not shuffled; the hash skips NULLs, hence their places are added.
    """
    nested = [f.name for f in incoming.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    plain = [c for c in incoming.columns if c not in nested]
    version = list(dict.fromkeys([*keys, *order, *nested, "_content"]))
    rows = _together(stored, incoming).withColumn("_content", F.xxhash64(*plain, *[F.isnull(c) for c in plain]))
    # Where a version of a row is found: 0 only stored, 1 only incoming, 2 both.
    found = (2 * F.max("_incoming") - F.min("_incoming")).alias("_found")
    versions = rows.select(*version, "_incoming").repartition(*keys).groupBy(*version).agg(F.sum("_incoming").alias("_rows"), found)
    last = versions.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.max(F.struct(*order, "_found")).alias("_last"))
    return last.groupBy(_bucket(keys, buckets)).agg(F.sum("_rows"), F.count_if(F.col("_last._found") == 1))


def _upsert_changes(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], order: list[str], commit: dict) -> int:
    """Upsert into a table that holds rows, leaving the buckets in which nothing changes. The batch is
    read once to compare it and, only if something changed, once more to merge it."""
    stored = _read(spark, table, commit)
    compared = [tuple(r) for r in _compared(stored, incoming, keys, order, commit["buckets"]).collect()]
    count, replaced = sum(n for _, n, _ in compared), [b for b, _, changed in compared if changed]
    if replaced:
        rows = incoming.where(_bucket(keys, commit["buckets"]).isin(replaced))
        _write(spark, table, _merged(_read(spark, table, commit, replaced), rows, keys, order, commit["buckets"]), keys, commit, replaced)
    elif count:
        touch(spark, f"{table}/_commits/c{_next(spark, table)}", json.dumps(commit).encode())
    return count


def upsert(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], order: list[str],
           schema: T.StructType | None = None, buckets: int = BUCKETS, overlapping: bool = False) -> int:
    """Merge rows into a keyed lake table; returns how many rows came in.

    Per key, the row that is greatest under ``order`` stays; on a full tie the incoming one, so a
    replay changes nothing. A key of NULLs is a key like any other. Incoming rows may lack columns
    of the table: these keep their stored value, and are NULL for new keys. ``schema`` names all
    columns of a new table (by default those of the first batch) and ``buckets`` how it is dealt.
    Only buckets that hold incoming keys are read and written anew. Set ``overlapping`` for large
    batches that mostly repeat stored rows: they are compared with the table first, and buckets in
    which nothing changes are not written again. Every batch with rows leaves a commit.
    """
    commit = _commit(spark, table) or {
        "buckets": buckets, "schema": (schema or incoming.schema).jsonValue(), "writes": {}}
    if overlapping and commit["writes"]:
        return _upsert_changes(spark, table, incoming, keys, order, commit)
    incoming = incoming.persist()
    try:
        touched = _touched(incoming, keys, commit)
        if touched or not exists(spark, f"{table}/_commits"):
            stored = _read(spark, table, commit, list(touched))
            _write(spark, table, _merged(stored, incoming, keys, order, commit["buckets"]), keys, commit, list(touched))
        return sum(touched.values())
    finally:
        incoming.unpersist()


def append_new(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], buckets: int = BUCKETS) -> int:
    """Add the rows whose key the table does not hold yet, each key once; returns how many rows came in.

    Redelivered copies of a record never land twice, whatever the number of runs. Stored files stay
    as they are; of the touched buckets only the keys are read.
    """
    commit = _commit(spark, table) or {"buckets": buckets, "schema": incoming.schema.jsonValue(), "writes": {}}
    incoming = incoming.persist()
    try:
        touched = _touched(incoming, keys, commit)
        stored = _read(spark, table, commit, list(touched)).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        fresh = incoming.dropDuplicates(keys).join(stored, same, "left_anti")
        if touched or not exists(spark, f"{table}/_commits"):
            _write(spark, table, fresh, keys, commit, [])
        return sum(touched.values())
    finally:
        incoming.unpersist()


def change_rows(spark: SparkSession, table: str, keys: list[str], change: Callable[[DataFrame], DataFrame],
                totals: bool = False) -> int | tuple[int, int, int]:
    """Change or remove rows of a keyed lake table; returns how many rows that were or, with ``totals``,
    the table's rows before and after and the rows changed, all counted while looking for them.

    ``change`` gets the table's rows and returns them with a boolean column ``_changed``: true for
    rows that are different now, NULL for rows to remove, false for all others. Only buckets with
    such rows are written anew, and nothing is written if there are none.
    """
    commit = _commit(spark, table)
    if commit is None:
        return (0, 0, 0) if totals else 0
    # Per bucket (at most one entry each): its rows, those to remove and those that are different now.
    counts = [tuple(r) for r in change(_read(spark, table, commit)).groupBy(_bucket(keys, commit["buckets"])).agg(
        F.count(F.lit(1)), F.count_if(F.isnull("_changed")), F.count_if("_changed")).collect()]
    touched = [b for b, _, removed, different in counts if removed + different]
    if touched:
        rows = change(_read(spark, table, commit, touched)).where("_changed IS NOT NULL").drop("_changed")
        _write(spark, table, rows, keys, commit, touched)
    before, removed, different = (sum(c[i] for c in counts) for i in (1, 2, 3))
    return (before, before - removed, removed + different) if totals else removed + different


def overwrite_partitions(df: DataFrame, table: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Partitions the frame has no rows for are left untouched (dynamic partition overwrite).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(table))


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
