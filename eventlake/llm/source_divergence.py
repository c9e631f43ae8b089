"""How far the sources of each language differ in the words they use.

Words by source form one matrix of counts per language, mostly zeros. It is cut into tiles of a
bounded number of sources and words. In a tile, a quadtree marks the quadrants that hold any count:
where two sets of sources are both empty, all their differences have one price and are added
without looking at the words; the other leaves are compared cell by cell.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.frames import top_k_per_group
from eventlake.session import ensure_checkpoint_dir

# Bytes of words: ASCII letters in lower case and all bytes of other characters; the rest is space.
WORD_BYTES = bytes(b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
# Counts held in one task before they are passed on, and bytes of a text split at a time.
HELD, STEP = 300_000, 1 << 20
TILE_SOURCES, TILE_WORDS = 64, 4_096
LEAF_ROWS, LEAF_COLUMNS = 8, 64
SHARES, PRIOR = 1_000_000_000, 5
COUNTS = "lang string, source string, term string, n long, docs long"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded length."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + STEP)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, summed up within the task.
    An empty word stands for the source itself."""
    held: dict = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> pa.RecordBatch:
        rows = [(*group, word, n[word], docs[word]) for group, (n, docs) in held.items() for word in n]
        held.clear()
        types = [pa.string()] * 3 + [pa.int64()] * 2
        columns = zip(*rows) if rows else [()] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            n, docs = held[lang, source]
            seen = {b""}
            for some in words(text):
                n.update(some)
                seen.update(some)
            n[b""] += 0
            docs.update(seen)
            if len(n) > HELD:
                yield passed_on()
        if sum(len(n) for n, _ in held.values()) > HELD:
            yield passed_on()
    yield passed_on()


class Quadrants:
    """A matrix of prices whose quadtree marks the quadrants that hold any word. Rows and columns
    are padded to a power of two times those of a leaf."""

    def __init__(self, rows: int, columns: int, row: np.ndarray, column: np.ndarray, price: np.ndarray, empty: np.ndarray):
        self.empty = np.zeros(rows, np.int64)
        self.empty[:len(empty)] = empty
        self.prices = np.repeat(self.empty[:, None], columns, 1)
        self.prices[row, column] = price
        leaf = np.zeros((rows // LEAF_ROWS, columns // LEAF_COLUMNS), bool)
        leaf[row // LEAF_ROWS, column // LEAF_COLUMNS] = True
        self.levels = [leaf]
        while leaf.size > 1:
            r, c = leaf.shape
            leaf = leaf.reshape(-(-r // 2), min(r, 2), -(-c // 2), min(c, 2)).any((1, 3))
            self.levels.insert(0, leaf)


def differences(a: Quadrants, b: Quadrants, columns: int) -> np.ndarray:
    """Sum of the absolute differences over the columns in use, for each row of a and of b."""
    nodes, empty, shape = np.zeros((1, 3), np.int64), np.zeros((1, 1), np.int64), (1, 1)
    for left, right in zip(a.levels, b.levels):
        rows, cols = left.shape[0] // shape[0], left.shape[1] // shape[1]
        parts = np.array(np.unravel_index(np.arange(rows * rows * cols), (rows, rows, cols))).T
        nodes = (nodes[:, None] * [rows, rows, cols] + parts).reshape(-1, 3)
        empty, shape = empty.repeat(rows, 0).repeat(rows, 1), left.shape
        i, j, c = nodes.T
        filled = left[i, c] | right[j, c]
        span = a.prices.shape[1] // shape[1]
        np.add.at(empty, (i[~filled], j[~filled]), np.clip(columns - c[~filled] * span, 0, span))
        nodes = nodes[filled]
    total = empty.repeat(LEAF_ROWS, 0).repeat(LEAF_ROWS, 1) * np.abs(a.empty[:, None] - b.empty)
    for i, j, c in nodes * [LEAF_ROWS, LEAF_ROWS, LEAF_COLUMNS]:
        used = slice(c, min(c + LEAF_COLUMNS, columns))
        cells = a.prices[i:i + LEAF_ROWS, None, used] - b.prices[None, j:j + LEAF_ROWS, used]
        total[i:i + LEAF_ROWS, j:j + LEAF_ROWS] += np.abs(cells).sum(2)
    return total


def padded(size: int, leaf: int) -> int:
    return leaf << max(0, -(-size // leaf) - 1).bit_length()


def compare_tile(key: tuple, cells: pa.Table) -> pa.Table:
    """Differences between the sources of two blocks over the words of one tile."""
    lang, first, second = (k.as_py() for k in key[:3])
    heads = cells.filter(pc.is_null(cells["term"]))
    cells = cells.filter(pc.is_valid(cells["term"]))
    _, column = np.unique(cells["term"].to_numpy(), return_inverse=True)
    width = int(column.max(initial=-1)) + 1
    # Words of many sources come first, so that the zeros lie together.
    column = np.argsort(np.argsort(-np.bincount(column, minlength=width), kind="stable"))[column] if width else column
    of_block, price = cells["block"].to_numpy(), cells["price"].to_numpy()
    blocks = {}
    names = {b: sorted(heads.filter(pc.equal(heads["block"], b))["source"].to_pylist()) for b in {first, second}}
    rows, columns = padded(max(map(len, names.values())), LEAF_ROWS), padded(width, LEAF_COLUMNS)
    empty = dict(zip(heads["source"].to_pylist(), heads["price"].to_pylist()))
    for b, sources in names.items():
        place = {s: i for i, s in enumerate(sources)}
        mine = of_block == b
        row = np.array([place[s] for s in cells["source"].filter(pa.array(mine)).to_pylist()], np.int64)
        blocks[b] = Quadrants(rows, columns, row, column[mine], price[mine], np.array([empty[s] for s in sources], np.int64))
    total = differences(blocks[first], blocks[second], width)
    pairs = [(lang, s, t, int(total[i, j]), width, abs(empty[s] - empty[t]))
             for i, s in enumerate(names[first]) for j, t in enumerate(names[second]) if first != second or i < j]
    types = [pa.string()] * 3 + [pa.int64()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(zip(*pairs) if pairs else [()] * 6, types)],
                    ["lang", "source", "item", "value", "columns", "apart"])


def share(count: Column, total: Column, kept: Column) -> Column:
    """1 + the smoothed share of a count in steps of 1 / SHARES, rounded down, without rounding errors."""
    part = (count + PRIOR).cast("decimal(20,0)") * F.lit(SHARES).cast("decimal(10,0)")
    whole = (total + PRIOR * kept).cast("decimal(20,0)")
    return F.when(whole > 0, 1 + F.call_function("div", part, whole)).otherwise(0).cast("long")


def divergence(documents: DataFrame, least_documents: int = 30, listed: int = 50) -> DataFrame:
    """Compare the word shares of the sources of every language.

    ``documents`` has text, lang and source; nulls count as empty, other columns are ignored. Words
    are runs of letters and of characters outside ASCII, in ASCII lower case. A language keeps the
    words of at least ``least_documents`` of its documents. Rows with part ``pair`` give the summed
    difference between a source and each other source of its language; those with part ``term`` the
    ``listed`` words that a source uses most above its language's share. Ties go to the smaller item
    in byte order. Repeated rows count as documents of their own; no documents give no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    filled = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by word, the counts of a source and those of its language need no further shuffle.
    word = Window.partitionBy("lang", "term")
    counts = (filled.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_words, COUNTS)
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .select("lang", "source", "term", "n", F.sum("n").over(word).alias("all_n"), F.sum("docs").over(word).alias("all_docs"))
              .where((F.col("term") == "") | (F.col("all_docs") >= least_documents)).checkpoint())
    cells = counts.where("term <> ''")
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("sources"))
    groups = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
              .join(sizes, "lang").join(langs, "lang", "left").na.fill(0)
              .withColumn("blocks", F.ceil(F.col("sources") / TILE_SOURCES).cast("int"))
              .withColumn("tiles", F.greatest(F.lit(1), F.ceil(F.col("kept") / TILE_WORDS).cast("int")))).checkpoint()
    priced = cells.join(groups, ["lang", "source"]).withColumn("price", share(F.col("n"), F.col("total"), F.col("kept")))
    return pair_part(groups, priced).unionByName(term_part(priced, listed))


def pair_part(groups: DataFrame, priced: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language, ranked for each of them."""
    heads = groups.select("*", F.lit(None).cast("string").alias("term"), share(
        F.lit(0), F.col("total"), F.col("kept")).alias("price"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    cells = priced.withColumn("tile", F.pmod(F.xxhash64("term"), F.col("tiles")).cast("int"))
    columns = ["lang", "source", "term", "price", "tile", "blocks"]
    placed = heads.select(columns).union(cells.select(columns)).withColumn(
        "block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = placed.select("lang", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                          "tile", "block", "source", "term", "price")
    found = tiles.groupBy("lang", "first", "second", "tile").applyInArrow(
        compare_tile, "lang string, source string, item string, value long, columns long, apart long")
    whole = found.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"), F.sum("columns").alias("columns"), F.max("apart").alias("apart"))
    # Words that neither block uses appear in no tile.
    whole = whole.join(groups.select("lang", "kept").distinct(), "lang").withColumn(
        "value", F.col("value") + (F.col("kept") - F.col("columns")) * F.col("apart"))
    both = whole.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("p"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return both.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value").withColumn("rank", rank)


def term_part(priced: DataFrame, listed: int) -> DataFrame:
    """The words each source uses most above the share they have in its language."""
    above = priced.withColumn("value", F.col("price") - share(F.col("all_n"), F.col("lang_total"), F.col("kept")))
    rows = above.where("n > 0 and value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return top_k_per_group(rows, ["lang", "source"], listed, [F.desc("value"), F.asc("item")], "item")
