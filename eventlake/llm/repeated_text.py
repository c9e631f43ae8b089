"""Finding and removing passages that repeat anywhere in a corpus, byte for byte.

Every string of LENGTH bytes is represented by a position inside it that its content alone picks
(the smallest hash of GRAM bytes), so equal strings agree on it. The suffixes that begin at these
positions form a sparse suffix array: those with equal first bytes meet in one task and are sorted,
and a stack scan over their common prefixes yields the tree of prefix intervals. Within an interval,
occurrences are grouped by how far they also agree to the left; a group whose members are preceded
by different bytes is a maximal repeat and is reported with all its occurrences.

First bytes that very many texts share would bring too many suffixes to one task. To remove repeats,
the strings around those are compared by hash instead, which any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.hashing import range_hashes
from eventlake.session import ensure_checkpoint_dir

LENGTH, GRAM = 200, 40
# Bytes before and after a position that a string represented by it can reach.
LEFT, RIGHT = LENGTH - GRAM, LENGTH
# Suffixes sorted at once; a run never splits those with equal first bytes.
RUN = 15_000
# Fills contexts beyond the ends of a text; no UTF-8 text has this byte.
PAD = b"\xff"
PIECE = 1 << 20
# Copies of a text, or positions with equal first bytes, from which on they are not gathered in one
# task. The positions are estimated from one in SAMPLE texts; results do not depend on it.
COMMON, SAMPLE = 2_000, 16
# Tells strings apart whose hashes are equal by chance.
SYMBOLS = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every window: one part reaches back to a block border, one ahead."""
    blocks = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = len(values) - width + 1
    return pick(back[:windows], ahead[width - 1:width - 1 + windows])


def anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that represent the strings of LENGTH bytes of a text, and the hashes of their
    first GRAM bytes: all places where a string has its smallest hash."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, max(len(codes) - LENGTH + 1, 0), PIECE):
        piece = codes[start:start + PIECE + LENGTH - 1]
        own = range_hashes(piece, slice(0, len(piece) - GRAM + 1), slice(GRAM, None))
        lowest = slide(own, LEFT + 1, np.minimum)
        at = np.flatnonzero(own == slide(np.pad(lowest, LEFT), LEFT + 1, np.maximum))
        places.append(at + start)
        hashes.append(own[at])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def anchor_list(text: Column | str, without: np.ndarray) -> Column:
    """Anchors of a text as array<struct<gram, at>>, leaving out some grams."""
    @F.arrow_udf("array<struct<gram:bigint,at:int>>")
    def listed(texts: pa.Array) -> pa.Array:
        found = [anchors(np.frombuffer((t.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)) for t in texts]
        if len(without):
            found = [(at[keep], gram[keep]) for at, gram in found for keep in [~np.isin(gram.view(np.int64), without)]]
        offsets = np.cumsum([0, *(len(at) for at, _ in found)], dtype=np.int32)
        at, gram = (np.concatenate([*(f[i] for f in found), np.empty(0, kind)]).astype(kind) for i, kind in ((0, np.int32), (1, np.uint64)))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([gram.view(np.int64), at], ["gram", "at"]))

    return listed(text)


def outermost(at: list[int], around: list[bytes]) -> list[int]:
    """The first and last of equal contexts in every LENGTH bytes of a text. They repeat as a whole
    and overlap, so the spans of these two cover those between them, as in a long line of dashes."""
    ends = {}
    for i, found in enumerate(zip(around, (p // LENGTH for p in at))):
        ends[found] = (ends.get(found, (i,))[0], i)
    return sorted({i for both in ends.values() for i in both})


def contexts(batches: Iterator[pa.RecordBatch], merged: bool = False) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed position of each text: LEFT before it and RIGHT from it on.
    Merged, positions whose spans others cover are left out."""
    for batch in batches:
        for key, text, places in zip(*(batch.column(c) for c in ("key", "text", "places"))):
            raw = PAD * LEFT + text.as_py().encode("utf-8", "surrogatepass") + PAD * RIGHT
            at = np.sort(places.values.to_numpy(zero_copy_only=False))
            around = [raw[p:p + LEFT + RIGHT] for p in at.tolist()]
            if merged and len(set(around)) < len(around):
                kept = outermost(at.tolist(), around)
                at, around = at[kept], [around[i] for i in kept]
            gram = range_hashes(np.frombuffer(b"".join(around), np.uint8), np.arange(len(at)) * (LEFT + RIGHT) + LEFT,
                                np.arange(len(at)) * (LEFT + RIGHT) + LEFT + GRAM)
            yield pa.record_batch([pa.array(gram.view(np.int64)), pa.array(np.full(len(at), key.as_py())), pa.array(at, pa.int32()),
                                   pa.array(around, pa.binary())], ["gram", "key", "at", "around"])


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the rows of two byte matrices."""
    differs = a != b
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


def intervals(prefix: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common prefix, first, last) of all prefix intervals of sorted suffixes, found with a stack
    from prefix[i], the length that suffixes i and i + 1 have in common."""
    stack = []
    for i, length in enumerate([*prefix, 0]):
        first = i
        while stack and stack[-1][0] > length:
            common, first = stack.pop()
            yield common, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(around: np.ndarray, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of the repeats of LENGTH or more bytes among contexts (a byte matrix), interval by
    interval: repeat number, row, bytes before the row's position, and bytes from it on."""
    order = np.lexsort((np.ascontiguousarray(around[:, LEFT:]).view(f"S{RIGHT}")[:, 0], grams))
    sorted_ = around[order]
    right, left = sorted_[:, LEFT:], np.ascontiguousarray(sorted_[:, LEFT - 1::-1])
    room = [(side != PAD[0]).sum(1) for side in (left, right)]
    prefix = np.minimum(common_prefix(right[:-1], right[1:]), np.minimum(room[1][:-1], room[1][1:]))
    prefix[(grams[order][:-1] != grams[order][1:]) | (prefix < GRAM)] = 0
    by_left = left.view(f"S{LEFT}")[:, 0]
    repeat = 0
    for common, first, last in intervals(prefix.tolist()):
        members = np.arange(first, last + 1)
        members = members[np.argsort(by_left[first:last + 1], kind="stable")]
        shared = np.minimum(common_prefix(left[members[:-1]], left[members[1:]]), np.minimum(room[0][members[:-1]], room[0][members[1:]]))
        long_ = shared + common >= LENGTH
        if not long_.any():
            continue
        # Neighbours that agree far enough form runs; a member reaches as far as its nearer neighbour.
        run = np.cumsum(~np.concatenate([[False], long_]))
        reach = np.maximum(np.append(shared * long_, 0), np.insert(shared * long_, 0, 0))
        kept = np.append(long_, False) | np.insert(long_, 0, False)
        yield run[kept] + repeat, order[members[kept]], reach[kept], np.full(kept.sum(), common)
        repeat += run[-1] + 1


def reaches(around: pa.Array, grams: np.ndarray) -> np.ndarray:
    """How far repeats reach before and from the position of each context, 0 without any.

    All repeats around a position contain it, so they add up to one span. Equal contexts are
    compared with the others only once.
    """
    coded = around.dictionary_encode()
    which = coded.indices.to_numpy()
    _, first, copies = np.unique(which, return_index=True, return_counts=True)
    contexts_ = matrix(coded.dictionary)
    room = np.stack([(side != PAD[0]).sum(1) for side in (contexts_[:, :LEFT], contexts_[:, LEFT:])])
    reach = room * ((copies > 1) & (room.sum(0) >= LENGTH))
    for _, row, before, after in maximal_repeats(contexts_, grams[first]):
        reach[:, row] = np.maximum(reach[:, row], [before, after])
    return reach[:, which]


def matrix(around: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(around.to_pylist()), np.uint8).reshape(-1, LEFT + RIGHT)


def repeats(batches: Iterator[pa.RecordBatch], merged: bool = False) -> Iterator[pa.RecordBatch]:
    """Occurrences (key, start, end, gram, repeat) of maximal repeats among contexts in the order of
    their first bytes; merged, the occurrences around one position become one span (repeat 0)."""
    held, rows = [], 0

    def scan(table: pa.Table) -> pa.RecordBatch:
        gram, key, at = (table[c].to_numpy() for c in ("gram", "key", "at"))
        _, first = np.unique(np.stack([gram, key, at]), axis=1, return_index=True)  # equal texts may come twice
        around = table["around"].take(first).combine_chunks()
        gram, key, at = gram[first], key[first], at[first]
        if merged:
            reach = reaches(around, gram)
            row = np.flatnonzero(reach[1])
            repeat, before, after = np.zeros(len(row)), *reach[:, row]
        else:
            found = [(np.empty(0, np.int64),) * 4, *maximal_repeats(matrix(around), gram)]
            repeat, row, before, after = (np.concatenate(c) for c in zip(*found))
        return pa.record_batch([pa.array(c.astype(np.int64)) for c in (
            key[row], at[row] - before, at[row] + after, gram[row], repeat)], ["key", "start", "end", "gram", "repeat"])

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= RUN:
            table = pa.Table.from_batches(held)
            gram = table["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
            if cut:
                yield scan(table.slice(0, cut))
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield scan(pa.Table.from_batches(held))


def strings_around(batches: Iterator[pa.RecordBatch], grams: np.ndarray, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Strings of LENGTH bytes (key, start, hash, other, known) that hold an anchor with one of the
    grams. Of those known to repeat, the first and last in every LENGTH bytes stand for all."""
    rows, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows)], ["key", "start", "hash", "other", "known"])

    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            codes = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            at, gram = anchors(codes)
            at = at[np.isin(gram.view(np.int64), grams)]
            if not len(at):
                continue
            # A string holds an anchor if it starts at most LEFT bytes before it.
            steps = np.bincount(np.maximum(at - LEFT, 0), minlength=len(codes) + 1) - np.bincount(at + 1, minlength=len(codes) + 1)
            starts = np.flatnonzero(np.cumsum(steps)[:len(codes) - LENGTH + 1])
            for first in range(0, len(codes), PIECE):
                start = starts[slice(*np.searchsorted(starts, [first, first + PIECE]))]
                if not len(start):
                    continue
                piece = codes[first:first + PIECE + LENGTH - 1]
                hashes, other = (range_hashes(c, start - first, start - first + LENGTH).view(np.int64) for c in (piece, SYMBOLS[piece]))
                sure = np.isin(hashes, known)
                keep = ~sure
                part = start[sure] // LENGTH
                edge = np.append(True, part[1:] != part[:-1])[:len(part)]
                keep[np.flatnonzero(sure)[edge | np.append(edge[1:], True)[:len(part)]]] = True
                rows.append([np.full(keep.sum(), key), start[keep], hashes[keep], other[keep], sure[keep]])
                size += keep.sum()
                if size >= PIECE:
                    yield packed()
                    rows, size = [], 0
    if rows:
        yield packed()


def common_repeats(texts: DataFrame, sample: DataFrame, grams: np.ndarray) -> DataFrame:
    """Spans (key, start, end) of all strings of LENGTH bytes that repeat and hold an anchor with
    one of the grams. Strings that the sample shows to be common are not compared again."""
    kind = "key long, start long, hash long, other long, known boolean"
    place = F.xxhash64("key", "start")
    common = sample.mapInArrow(partial(strings_around, grams=grams, known=np.empty(0, np.int64)), kind).groupBy("hash", "other").agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.max(place).alias("last")).where(F.col("n") >= least()).where("one < last")
    strings = texts.mapInArrow(partial(strings_around, grams=grams, known=longs(common.select("hash"))), kind)
    # Only the others need to meet; the known ones are spread by where they stand.
    same = Window.partitionBy("hash", "other", F.when(F.col("known"), place))
    found = strings.withColumn("one", F.min(place).over(same)).withColumn("last", F.max(place).over(same)).where("known or one < last")
    # Strings that start within LENGTH bytes overlap or touch, so they add up to one span.
    return found.groupBy("key", F.floor(F.col("start") / LENGTH)).agg(
        F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).select("key", "start", "end")


def longs(column: DataFrame) -> np.ndarray:
    return column.toArrow().column(0).to_numpy().astype(np.int64)


def least() -> int:
    """How often something common occurs in the sample."""
    return max(2, COMMON // SAMPLE)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (key, start, end) that add up to all strings of LENGTH bytes that repeat in texts
    (key, text), however many texts share one."""
    sample = texts.where(F.pmod("key", F.lit(SAMPLE)) == 0)
    grams = longs(sample.select(F.explode(anchor_list("text", np.empty(0, np.int64))).alias("a")).groupBy("a.gram").count().where(
        F.col("count") >= least()).select("gram"))
    rare = repeated_passages(texts, merged=True, without=grams).select("key", "start", "end")
    return rare.union(common_repeats(texts, sample, grams)) if len(grams) else rare


def repeated_passages(texts: DataFrame, merged: bool = False, without: np.ndarray = np.empty(0, np.int64)) -> DataFrame:
    """All occurrences (key, start, end, gram, repeat) of maximal repeats of LENGTH or more bytes
    in texts (key, text), where equal texts have equal keys and count once. Occurrences with the
    same (gram, repeat) are one repeat; start and end are bytes, end exclusive. Merged, there is
    one span for all repeats around a position. Repeats around the grams in without are left out;
    all positions with one of the other grams meet in one task."""
    found = texts.select("key", F.explode(anchor_list("text", without)).alias("a")).select("key", "a.*")
    place, same = F.xxhash64("key", "at"), Window.partitionBy("gram")
    twice = found.withColumn("one", F.min(place).over(same)).withColumn("other", F.max(place).over(same)).where("one < other")
    places = twice.groupBy("key").agg(F.collect_set("at").alias("places"))
    around = texts.join(places, "key").mapInArrow(
        partial(contexts, merged=merged), "gram long, key long, at int, around binary")
    return around.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        partial(repeats, merged=merged), "key long, start long, end long, gram long, repeat long")


def cut_spans(text: Column, spans: Column) -> Column:
    """(n_removed, n_spans, kept) of a text without the bytes of its spans (start, end)."""
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, all_spans):
            raw, kept, at, removed, runs = text.as_py().encode("utf-8", "surrogatepass"), [], 0, 0, 0
            last = -1  # where the current run of removed bytes ends
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                runs += start > last
                kept.append(raw[at:start])
                removed += max(0, end - max(at, start))
                at, last = max(at, end), max(last, end)
            rows.append({"n_removed": removed, "n_spans": runs, "kept": b"".join([*kept, raw[at:]])})
        return pa.array(rows, kind)

    return cut(text, spans)


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document: kept (binary) is the text without
    every byte that a string of LENGTH bytes covers which also starts anywhere else.

    Null texts are empty. Texts that occur more than once and are long enough vanish. Texts are
    told apart by a 64-bit hash of their content.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(doc_id).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("key"))
    size = F.octet_length("text").cast("long")
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"), F.first(size).alias("size")).where("copies > 1")
    # One copy stands for all of a text that is common; the others need no comparison.
    common = F.broadcast(copies.where(F.col("copies") >= COMMON).select("key").checkpoint())
    single, many = rows.join(common, "key", "left_anti"), rows.join(common, "key", "left_semi")
    # The search for repeats and the cut join the same rows by key, so Spark shuffles the texts once for both.
    texts = single.select("key", "text", "doc_id").union(many.groupBy("key").agg(F.first("text"), F.first("doc_id")))
    found = repeated_spans(texts).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    spans = found.join(copies, "key", "full").select("key", "copies", F.when(F.col("size") >= LENGTH, whole).otherwise(F.col("spans")).alias("spans"))
    cut = texts.join(spans, "key", "left").where(F.coalesce("copies", F.lit(1)) < COMMON).select("doc_id", size.alias("n_bytes"), cut_spans(
        F.col("text"), F.col("spans")).alias("cut")).select("doc_id", "n_bytes", "cut.*")
    gone = size >= LENGTH
    return cut.union(many.select("doc_id", size, F.when(gone, size).otherwise(0), gone.cast("long"), F.when(gone, b"").otherwise(
        F.encode("text", "utf-8"))))
