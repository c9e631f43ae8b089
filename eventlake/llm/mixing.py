"""Mixing sources to target shares of words: which documents to take, and how often.

Every source gets a target from its weight. Whole copies of the source cover most of it; for the
rest, documents are counted by exact length, every length gives its even share, and a bounded
knapsack over the remaining counts closes the gap. A seeded draw picks the documents of each length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Words left to the knapsack; what lies beyond is filled with the longest documents that fit.
KNAPSACK = 1 << 15
# Documents of one source and length that are ranked together in one task.
RANKED = 5_000


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order (null last) take the weights in turn and share all words; a
    target stops at `most` times its source's words and the excess goes to the others by weight.
    That is min(cap, level * weight) for the one level at which the targets add up to all words:
    with sources ordered by cap / weight, it is the highest level that any number of capped
    sources leaves to the rest. One row per source is sorted here, never one per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0.0)))
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def fit(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each length to take so that their words come as near to the budget
    as possible without passing it."""
    total = sum(size * n for size, n in counts.items())
    even = max(0, budget - KNAPSACK // 2)
    take = {size: n * even // total for size, n in counts.items()} if total else dict.fromkeys(counts, 0)
    left = budget - sum(size * n for size, n in take.items())
    for size in sorted(counts, reverse=True):
        if left <= KNAPSACK:
            break
        more = min(counts[size] - take[size], left // size)
        take[size] += more
        left -= more * size
    # Bit s of `sums` tells whether s words can be reached; counts are split into powers of two.
    sums, steps = 1, []
    for size in sorted(counts, reverse=True):
        free, batch = min(counts[size] - take[size], left // size), 1
        while free > 0 and not sums >> left & 1:
            n = min(batch, free)
            steps.append((sums, size, n))
            sums |= sums << size * n & (1 << left + 1) - 1
            free, batch = free - n, batch * 2
    reached = sums.bit_length() - 1
    for before, size, n in reversed(steps):
        if not before >> reached & 1:
            take[size] += n
            reached -= size * n
    return take


def fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies and extra documents by length for one source."""
    row = rows.iloc[0]
    size = int(row.source_size)
    copies = int(row.target // size) if size else 0
    counts = dict(zip(rows["size"].tolist(), rows["n"].tolist()))
    extra = fit(round(row.target) - copies * size, {s: n for s, n in counts.items() if s}) if size else {}
    return rows.assign(copies=copies, extra=[extra.get(s, 0) for s in counts])


def mix(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0, into: str = "mix") -> DataFrame:
    """The documents with a struct column `into` (replacing one of that name): size (words),
    source_size, target (words wanted of its source), copies (how often to take the document,
    0 to `most`) and taken (words taken).

    A null text has no words and is never needed; a null source is a source of its own. Documents
    are drawn by their id, so rows that repeat an id are taken together, and reruns agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(doc_id))
    slim = documents.select(F.col(source).alias("source"), word_count(text).alias("size"), draw.alias("draw")).checkpoint()
    lengths = slim.groupBy("source", "size").agg(F.count("*").alias("n"))
    aims = targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most)
    plan = lengths.join(aims, lengths["source"].eqNullSafe(aims["source"])).drop(aims["source"]).groupBy("source").applyInPandas(
        fit_source, "source string, size long, n long, source_size long, target double, copies int, extra long").checkpoint()

    # The largest draw that is taken, for lengths of which some documents are taken and some not.
    # Draws are uniform, so equal ranges of them split a common length over many tasks.
    partly = plan.where("extra > 0 and extra < n").select(
        F.col("source").alias("of"), F.col("size").alias("length"), "extra", F.ceil(F.col("n") / RANKED).alias("parts"))
    drawn = slim.join(partly, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).withColumn(
        "part", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * F.col("parts")))
    group = ["of", "length"]
    parts = drawn.groupBy(*group, "extra", "part").agg(F.count("*").alias("within")).withColumn(
        "before", F.sum("within").over(Window.partitionBy(*group).orderBy("part")) - F.col("within"))
    edge = parts.where("before < extra").select(F.col("of").alias("o"), F.col("length").alias("l"), F.col("part").alias("p"), "before")
    rank = F.count("*").over(Window.partitionBy(*group, "part").orderBy("draw"))
    cuts = (drawn.join(edge, F.col("of").eqNullSafe(F.col("o")) & (F.col("length") == F.col("l")) & (F.col("part") == F.col("p")))
            .withColumn("rank", rank + F.col("before")).where("rank <= extra")
            .groupBy(*group).agg(F.max("draw").alias("cut")))

    decided = plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]) & (plan["size"] == cuts["length"]), "left").select(
        plan["source"], plan["size"], F.struct(
            "source_size", "target", "copies", "extra", "n", "cut").alias("plan"))
    others = [F.col(f"`{c}`") for c in documents.columns if c != into]
    rows = documents.select(F.struct(*others).alias("row"), word_count(text).alias("words"), draw.alias("drawn"), F.col(source).alias("origin"))
    more = F.when(F.col("plan.extra") == F.col("plan.n"), 1).when(F.col("drawn") <= F.col("plan.cut"), 1).otherwise(0)
    copies = F.when(F.col("words") > 0, F.col("plan.copies") + more).otherwise(F.col("plan.copies"))
    return (rows.join(decided, F.col("origin").eqNullSafe(decided["source"]) & (F.col("words") == decided["size"]))
            .select("row.*", F.struct(
                F.col("words").alias("size"), "plan.source_size", "plan.target", copies.cast("int").alias("copies"),
                (F.col("words") * copies).cast("long").alias("taken")).alias(into)))
