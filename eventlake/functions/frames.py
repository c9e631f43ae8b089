"""Small DataFrame-level building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame is a global aggregate (exactly one row) with its own columns. They are
    stacked with a missing-column union and collapsed by one tiny aggregate, which keeps
    the plan free of cartesian products.
    """
    columns = [c for df in frames for c in df.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep, per key, the row that is greatest under ``order`` (compared left to right,
    NULL lowest).

    This is an aggregate (``max_by``), not a window: each task keeps one candidate per key
    and the candidates are merged after the shuffle, so a key holding a large share of the
    rows never has to be sorted or buffered in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = F.max_by(F.struct(*rest), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition bounded heap plus one merge of at most
    k rows per partition, so only k rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint that is 0 on empty input."""
    return F.count_if(cond).cast("bigint")


def top_k_per_group(df: DataFrame, groups: list[str], k: int, order: list[Column], tiebreak: str,
                    rank_col: str = "rank", salts: int = 64) -> DataFrame:
    """The first ``k`` rows per group under ``order``, ranked from 1, safe for hot groups.

    Rows are first split by a hash of ``tiebreak`` into ``salts`` sub-groups, each keeping
    its own best ``k``; the final ranking then sees at most ``k * salts`` rows per group.
    A group holding a large share of all rows is thus sorted by many tasks, never one.
    """
    salt = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salts))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def next_in_sequence(df: DataFrame, key: str, seq: str, value: str, out: str,
                     bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``seq`` order (NULL for
    the last), like ``lead`` over ``partitionBy(key).orderBy(seq)``, for integer ``seq``.

    A key's rows are cut into ranges of ``bucket_width`` sequence numbers; ``lead`` runs
    within each range, and the last row of a range takes the first value of the key's next
    non-empty range. No task ever holds more than one range of one key, however many rows
    the key has.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(bucket_width)))
    inner = bucketed.withColumn(
        "_next", F.lead(value).over(Window.partitionBy(key, "_bucket").orderBy(seq)))
    firsts = (bucketed.groupBy(key, "_bucket").agg(F.min_by(value, F.col(seq)).alias("_first"))
              .withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")))
              .select(key, "_bucket", "_after"))
    return (inner.join(firsts, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce("_next", "_after"))
            .drop("_bucket", "_next", "_after"))
