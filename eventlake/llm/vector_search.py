"""Exact top-k search by inner product with a table of distances to pivots.

One more coordinate gives all vectors of the corpus the same length; the nearest vectors are then
those of highest inner product, and the triangle inequality applies. Distances of every vector to
some pivots are computed once. For a query, the largest difference between its distance to a pivot
and a candidate's bounds their distance from below; candidates are scored in the order of that
bound until no other can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir

PIVOTS = 32
# Vectors and queries that meet in one task, and candidates scored between two checks of the bound.
CORPUS_BLOCK, QUERY_BLOCK, STRIDE = 16_384, 4_096, 512


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def matrix(column: pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    """Rows of equal length as a matrix."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(rows), -1)


def augmented(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Corpus vectors with the coordinate that brings their squared length to `longest`."""
    missing = np.maximum(longest - (vectors.astype(float) ** 2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(missing)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def search_block(corpus: pa.Table, queries: pa.Table, pivots: np.ndarray, longest: float, k: int) -> pa.Table:
    """The k best rows of one block of the corpus for each query of one block."""
    found = []
    if len(corpus) and len(queries):
        ids, vectors, table = corpus["id"].to_numpy(), matrix(corpus["v"]), matrix(corpus["table"], float).T
        asked = matrix(queries["v"])
        to_pivots = distances(np.column_stack([asked, np.zeros(len(asked))]), pivots)
        lengths = (asked.astype(float) ** 2).sum(1) + longest
        for query, v, length, pivot in zip(queries["id"].to_pylist(), asked, lengths, to_pivots):
            bound = np.zeros(len(ids))
            for own, theirs in zip(pivot, table):
                np.maximum(bound, np.abs(theirs - own), out=bound)
            # Rounded distances may be off by a little; a score is an integer, so 1 is ample.
            best = (length - bound**2) / 2 + 1 + 1e-9 * length
            order = np.argsort(-best)
            top_ids, top = np.empty(0, np.int64), np.empty(0, np.int64)
            for start in range(0, len(order), STRIDE):
                if len(top) == k and best[order[start]] < top[-1]:
                    break
                some = order[start:start + STRIDE]
                some = some[ids[some] != query]
                top, top_ids = np.concatenate([top, vectors[some] @ v]), np.concatenate([top_ids, ids[some]])
                first = np.lexsort((top_ids, -top))[:k]
                top, top_ids = top[first], top_ids[first]
            found.append((np.full(len(top), query), top_ids, top))
    columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
    return pa.table([pa.array(np.concatenate(list(c)), pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_k(corpus: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of the corpus with the highest inner product for each query, as (query_id,
    rank, vec_id, score); ties go to the smaller id, and all rows come if there are fewer.

    Both inputs have id (bigint) and v (array<bigint>). Rows with a null id or vector take no
    part, a row with the query's own id is no candidate, and an id asked for repeatedly is asked
    once. Shorter vectors count as padded with zeros. The corpus is cut into blocks, the queries
    too, and every pair of blocks is one task's work.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    corpus = corpus.select("id", "v").where("id is not null and v is not null")
    size = corpus.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(
        F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).first()
    width, longest = max(size.width or 0, 1), float(size.longest or 0)
    padded = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("v", i), F.lit(0).cast("long")))
    corpus = corpus.select("id", padded.alias("v"))
    chosen = corpus.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = augmented(np.array([r.v for r in chosen], np.int64).reshape(-1, width), longest)

    @F.arrow_udf("array<double>")
    def pivot_table(rows: pa.Array) -> pa.Array:
        table = distances(augmented(matrix(pa.chunked_array([rows])), longest), pivots)
        return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(pivots), table.reshape(-1))

    asked = queries.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v")).select("id", padded.alias("v"))
    asked = asked.checkpoint()
    corpus_blocks, query_blocks = -(-size.n // CORPUS_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    left = corpus.select("id", "v", pivot_table("v").alias("table"), own(corpus_blocks).alias("c")).withColumn("q", every(query_blocks))
    right = asked.select("id", "v", own(query_blocks).alias("q")).withColumn("c", every(corpus_blocks))
    found = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInArrow(
        lambda a, b: search_block(a, b, pivots, longest, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
