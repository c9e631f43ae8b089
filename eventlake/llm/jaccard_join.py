"""Joining texts by the Jaccard similarity of their word n-grams.

Texts with the same n-grams form one class. MinHash bands propose groups of classes that may be
similar. Within a group, MinHash values are compared a few at a time and a pair is dropped once
the posterior probability that it reaches the threshold is negligible; all others are verified on
their full n-gram sets.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.graphs import components
from eventlake.llm.components import local_roots
from eventlake.llm.hashing import BASE, mixed, range_hashes
from eventlake.session import ensure_checkpoint_dir

WORDS = 5
BANDS, ROWS = 28, 5
# MinHash values compared at a time, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 20, 1e-4
# Classes and n-grams of a group that meet another block of it in one task.
BLOCK, BLOCK_GRAMS = 2_048, 2_000_000

RNG = np.random.default_rng(20)
FACTORS = RNG.integers(1 << 62, size=(2, BANDS * ROWS), dtype=np.uint64) * 2 + 1
PLACES = RNG.integers(1 << 62, size=64, dtype=np.uint64) * 2 + 1
# Scripts written without spaces: Thai to Lao, Myanmar, Khmer, kana, and Chinese characters.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 0 between words, 1 within words (letters, marks and digits), 2 a word of its own."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def grams(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the n-grams of a text's words (runs of letters and digits, in lower
    case; single characters in scripts without spaces). A text of fewer words is one gram; one
    without words has none."""
    text = text.lower()
    codes = np.frombuffer(text.encode("ascii"), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.concatenate([[0], character_kinds()[codes], [0]])
    # Between two characters one word ends and another begins unless both are within a word.
    edge = (kinds[1:] != 1) | (kinds[:-1] != 1)
    start, end = np.flatnonzero(edge & (kinds[1:] > 0)), np.flatnonzero(edge & (kinds[:-1] > 0))
    if not len(start):
        return np.empty(0, np.uint64)
    words = range_hashes(codes, start, end)
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * PLACES[i]
    return np.unique(mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each)."""
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 4096):
        values = hashes[start:start + 4096, None] * FACTORS[0] + FACTORS[1]
        np.minimum(lowest, (values >> np.uint64(32)).astype(np.uint32).min(0), out=lowest)
    return lowest


def sketch(text: Column | str) -> Column:
    """(n, x, y, bands, signature): number of n-grams, a 128-bit key of their set, one key per
    band of the MinHash signature, and the signature itself."""
    kind = pa.struct([("n", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    @F.arrow_udf("struct<n:bigint,x:bigint,y:bigint,bands:array<bigint>,signature:binary>")
    def sketches(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            hashes = grams(text.as_py() or "")
            values = signature(hashes)
            bands = (values.reshape(BANDS, ROWS).astype(np.uint64) * PLACES[:ROWS]).sum(1, dtype=np.uint64)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE))
            x, y = (int(np.int64(np.uint64(h.sum(dtype=np.uint64)))) if len(h) else 0 for h in (hashes, mixed(hashes * PLACES[9])))
            rows.append((len(hashes), x, y, bands.view(np.int64).tolist(), values.tobytes()))
        return pa.array([dict(zip(("n", "x", "y", "bands", "signature"), r)) for r in rows], kind)

    return sketches.asNondeterministic()(text)


def gram_hashes(text: Column | str) -> Column:
    """The n-gram hashes of a text as binary."""
    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([grams(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return hashes(text)


@lru_cache
def least_matches(compared: int, threshold: float) -> int:
    """The fewest equal values among those compared that leave a pair in the race.

    With a uniform prior, the posterior probability of a similarity of at least t after m of n
    matches is that of at most m successes in n + 1 trials of probability t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= TOLERANCE:
            return m
    return compared


def similar_pairs(cell: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks of a group (or within one): for each class linked, the documents
    it links with and the smallest id it is connected to here."""
    ids, first = np.unique(cell["id"].to_numpy(), return_index=True)
    cell = cell.take(first)
    copies, part, i, j = cell["copies"].to_numpy(), cell["part"].to_numpy(), cell["i"][0].as_py(), cell["j"][0].as_py()
    values = np.stack([np.frombuffer(s.as_py(), np.uint32) for s in cell["signature"]])
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in cell["grams"]]
    sizes = np.array([len(s) for s in sets])
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(places, np.cumsum(sizes)[:-1])
    mark = np.zeros(len(known), bool)
    right, found = np.flatnonzero(part == j), []
    for a in np.flatnonzero(part == i):
        others = right[right > a] if i == j else right
        matches = np.zeros(len(others), int)
        for start in range(0, values.shape[1], STEP):
            matches += (values[others, start:start + STEP] == values[a, start:start + STEP]).sum(1)
            race = matches >= least_matches(start + STEP, threshold)
            others, matches = others[race], matches[race]
        if len(others):
            mark[sets[a]] = True
            shared = np.add.reduceat(mark[np.concatenate([sets[b] for b in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            mark[sets[a]] = False
            near = others[shared >= threshold * (sizes[a] + sizes[others] - shared) - 1e-9]
            found.append((np.full(len(near), a), near))
    a, b = (np.concatenate([*side, np.empty(0, np.int64)]).astype(np.int64) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    node, root = local_roots(ids[a], ids[b])
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    return pa.table({"id": node, "root": root, "links": links[np.searchsorted(ids, node)]})


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row (doc_id, class_id, n_links) per document: the smallest id reachable over links of
    at least the threshold's similarity, and how many other documents it links with.

    Texts without words (null and empty ones too) and rows with a null id link with nothing. Rows
    that repeat an id count as documents of their own with the same id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = source.select("id", sketch("text").alias("s")).select("id", "s.*").checkpoint()
    fit = rows.where("id is not null and n > 0")
    classes = fit.groupBy("x", "y").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"),
                                        F.first("bands").alias("bands"), F.first("signature").alias("signature")).checkpoint()
    bands = classes.select("id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("id").alias("low"), F.count("*").alias("held")).where("held > 1").select(F.col("band").alias("of"), "low")
    groups = components(bands.join(lowest, F.col("band") == F.col("of")).select(F.col("id").alias("a"), F.col("low").alias("b")))

    members = classes.drop("bands").join(groups, F.col("id") == F.col("node")).drop("node")
    parts = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_GRAMS)).cast("int").alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    texts = source.join(members, "id").select("component", "part", "parts", "id", "copies", "signature", gram_hashes("text").alias("grams"))
    cells = texts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "id", "copies", "part", "signature", "grams")
    found = cells.groupBy("component", "i", "j").applyInArrow(
        lambda cell: similar_pairs(cell, threshold), "id long, root long, links long").checkpoint()
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = classes.select("x", "y", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        joined, F.col("id") == F.col("node"), "left").select(
        F.col("x").alias("of_x"), F.col("y").alias("of_y"), F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    fits = (F.col("x") == F.col("of_x")) & (F.col("y") == F.col("of_y")) & F.col("id").isNotNull() & (F.col("n") > 0)
    return rows.select("id", "n", "x", "y").join(totals, fits, "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
