"""Looking up, for each row, what was known at its time: point-in-time joins over merged time lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_SECONDS = 6 * 3600


def with_state(rows: DataFrame, changes: DataFrame, key: str, time: str, state: str,
               range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Add to each row the greatest ``state`` among the ``changes`` of its key up to and including
    its time, or NULL if there is none.

    ``state`` is a column of ``changes`` that can be ordered, such as a struct whose first field
    decides; ``key`` and ``time`` exist on both sides. Rows and changes are merged into one time
    line per key, cut into ranges of fixed length. A running maximum covers the range itself, and
    the greatest state of all earlier ranges is carried into it, so no task holds the whole history
    of a very active key. Rows without a key never match and take no part in the merge.
    """
    columns = rows.columns
    line = (rows.where(F.col(key).isNotNull()).withColumn("_row", F.lit(True))
            .unionByName(changes.where(F.col(key).isNotNull() & F.col(time).isNotNull())
                         .select(key, time, F.col(state).alias("_state")), allowMissingColumns=True)
            .withColumn("_range", F.floor(F.unix_seconds(time) / F.lit(range_seconds))))
    within = Window.partitionBy(key, "_range").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy(key, "_range").agg(F.max("_state").alias("_state"))
               .select(key, "_range", F.max("_state").over(earlier).alias("_carried")).where("_carried IS NOT NULL"))
    found = (line.withColumn("_within", F.max("_state").over(within)).where("_row")
             .join(carried, [key, "_range"], "left")
             .select(*columns, greater("_within", "_carried").alias(state)))
    nameless = rows.where(F.col(key).isNull()).withColumn(state, F.lit(None).cast(changes.schema[state].dataType))
    return found.unionByName(nameless)


def greater(a: str, b: str) -> Column:
    """The greater of two values of any type that can be ordered; NULL counts as least."""
    return F.when(F.col(b).isNull() | (F.col(a) >= F.col(b)), F.col(a)).otherwise(F.col(b))
