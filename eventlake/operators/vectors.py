"""The vector collection of events and nearest-neighbour retrieval over it.

The collection holds each event's current embedding (latest ``embedded_at``, then greatest
model name). Retrieval scores by cosine similarity in double precision and ranks by the
score rounded to 9 decimals, ties by ascending event id, so identical vectors tie.

Exact retrieval: queries and corpus are hashed into blocks of bounded size; each
(query block, corpus block) cell meets in one task, which multiplies the two in NumPy and keeps only
each query's best ``k`` (ties at the cut resolved by event id). A small per-query window merges the
cells. Cost grows with queries x corpus. Approximate retrieval scores only the lists of similar
vectors that are nearest to a query, as many as a measured recall asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.frames import latest_per_key
from eventlake.functions.numeric import l2_norm
from eventlake.session import ensure_checkpoint_dir

SCORE_DECIMALS = 9
# The index of the approximate search: lists at most, rows that measure its recall, rows per part of
# the corpus, queries that are searched together, and rows that are compared with them at once.
MOST_LISTS, AUDITED, PART_ROWS, BLOCK_ROWS, STEP = 4096, 256, 1 << 18, 4096, 1024
CANDIDATE_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rkey", T.DoubleType()),
])


def current_vectors(event_vectors: DataFrame) -> DataFrame:
    """Each event's current embedding with its Euclidean norm (NULL for a NULL embedding)."""
    latest = latest_per_key(event_vectors, ["event_id"], ["embedded_at", "model"])
    return latest.select("event_id", "model", "embedding", "embedded_at", l2_norm("embedding").alias("norm"))


def searchable(vectors: DataFrame, id_col: str) -> DataFrame:
    """Rows with a usable vector: non-NULL and not all zeros (positive norm)."""
    return (vectors.withColumn("norm", l2_norm("embedding"))
            .where(F.col("norm") > 0)
            .select(F.col(id_col).alias("id"), F.col("embedding").alias("vec"), "norm"))


def _unit_matrix(vecs, norms) -> np.ndarray:
    mat = np.asarray([np.asarray(v, dtype=np.float64) for v in vecs], dtype=np.float64)
    return mat / np.asarray(norms, dtype=np.float64)[:, None]


def _best_k(qidx: np.ndarray, cid: np.ndarray, score: np.ndarray, rkey: np.ndarray, k: int):
    """Keep, per query index, the first ``k`` candidates by (rkey desc, cid asc)."""
    if len(qidx) == 0:
        return qidx, cid, score, rkey
    order = np.lexsort((cid, -rkey, qidx))
    qidx, cid, score, rkey = qidx[order], cid[order], score[order], rkey[order]
    starts = np.r_[0, np.flatnonzero(np.diff(qidx)) + 1]
    pos = np.arange(len(qidx)) - np.repeat(starts, np.diff(np.r_[starts, len(qidx)]))
    keep = pos < k
    return qidx[keep], cid[keep], score[keep], rkey[keep]


def _cell_scorer(k: int, chunk: int, exclude_self: bool, gated: bool):
    """Score one (query block, corpus block) cell and keep each query's best ``k``."""

    def score(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return pd.DataFrame({c: [] for c in CANDIDATE_SCHEMA.fieldNames()})
        qids = qdf["q_id"].to_numpy(np.int64)
        qmat = _unit_matrix(qdf["q_vec"], qdf["q_norm"])
        qgate = qdf["q_gate"].to_numpy(np.int64) if gated else None
        keep = ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)])
        for start in range(0, len(cdf), chunk):
            part = cdf.iloc[start:start + chunk]
            cids = part["c_id"].to_numpy(np.int64)
            sims = qmat @ _unit_matrix(part["c_vec"], part["c_norm"]).T
            if gated:
                sims[qgate[:, None] > part["c_gate"].to_numpy(np.int64)[None, :]] = -np.inf
            if exclude_self:
                sims[qids[:, None] == cids[None, :]] = -np.inf
            rk = np.round(sims, SCORE_DECIMALS)
            if rk.shape[1] > k:
                kth = -np.partition(-rk, k - 1, axis=1)[:, k - 1]
                qi, ci = np.nonzero((rk >= kth[:, None]) & np.isfinite(rk))
            else:
                qi, ci = np.nonzero(np.isfinite(rk))
            for acc, new in zip(keep, (qi, cids[ci], sims[qi, ci], rk[qi, ci])):
                acc.append(new)
            keep = tuple([m] for m in _best_k(*[np.concatenate(a) for a in keep], k))
        qi, ci, sc, rk = (np.concatenate(a) for a in keep)
        return pd.DataFrame({"query_id": qids[qi], "event_id": ci, "score": sc, "rkey": rk})

    return score


def _rank(candidates: DataFrame, k: int, key: str = "query_id", rank_col: str = "rank") -> DataFrame:
    """Top ``k`` per query among a bounded set of candidates, ranked from 1."""
    w = Window.partitionBy(key).orderBy(F.desc("rkey"), F.asc("event_id"))
    return (candidates.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k).drop("rkey"))


def exact_top_k(spark: SparkSession, queries: DataFrame, corpus: DataFrame, k: int,
                query_gate: Column | None = None, corpus_gate: Column | None = None,
                exclude_self: bool = False, block_rows: int = 4096, chunk: int = 2048,
                counts: tuple[int, int] | None = None) -> DataFrame:
    """Exact top ``k`` corpus rows per query by cosine: ``query_id, rank, event_id, score``.

    ``queries`` and ``corpus`` have ``id, vec, norm``. With gates, a corpus row is eligible
    for a query only when ``corpus_gate >= query_gate`` (both bigint).

    Both sides are hashed by id into blocks of about ``block_rows`` rows. A query row is
    sent to every corpus block of its query block and a corpus row to every query block,
    so each (query block, corpus block) cell meets in one task with bounded input; the task
    multiplies the two in NumPy and emits at most ``k`` rows per query (plus ties at the
    cut). Nothing passes through the driver but the two row counts.
    """
    nq, nc = counts or (queries.count(), corpus.count())
    bq, bc = max(1, -(-nq // block_rows)), max(1, -(-nc // block_rows))
    gated = query_gate is not None

    def side(df: DataFrame, prefix: str, own: str, other: str, n_own: int, n_other: int,
             gate: Column | None) -> DataFrame:
        # Each side gets its own column names, so a corpus matched against itself still
        # resolves to two distinct inputs of the cogroup.
        cols = [F.col("id").alias(f"{prefix}_id"), F.col("vec").alias(f"{prefix}_vec"),
                F.col("norm").alias(f"{prefix}_norm")] + ([gate.alias(f"{prefix}_gate")] if gated else [])
        return (df.select(*cols)
                .withColumn(own, F.pmod(F.xxhash64(f"{prefix}_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>"))))

    q = side(queries, "q", "qb", "cb", bq, bc, query_gate)
    c = side(corpus, "c", "cb", "qb", bc, bq, corpus_gate)
    candidates = (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
                  .applyInPandas(_cell_scorer(k, chunk, exclude_self, gated), CANDIDATE_SCHEMA))
    return _rank(candidates, k).select("query_id", "rank", "event_id", "score")


def _list_order(centers: np.ndarray, most: int):
    """A column function: the ``most`` lists whose centres are nearest to a vector, nearest first."""
    def near(vectors: list) -> np.ndarray:
        score = np.stack(vectors).astype(np.float64) @ centers.T
        return score.argmax(axis=1)[:, None] if most == 1 else np.argsort(-score, axis=1, kind="stable")[:, :most]

    @F.pandas_udf("array<int>")
    def order(vectors: pd.Series) -> pd.Series:
        return pd.Series([row for start in range(0, len(vectors), STEP)
                          for row in near(vectors.iloc[start:start + STEP].to_list()).astype(np.int32)], dtype=object)
    return order


def _list_scorer(centers: np.ndarray, probes: int, k: int, exclude_self: bool):
    """Score a block of queries against the lists they read in one part of the corpus, and keep each query's best ``k``.

    Some rows are read by every query and set a bar; of the lists, only rows above it are gathered.
    Candidates are found in single precision, twice as many as asked for, and then scored in double.
    """
    most = 2 * k

    def search(qids, queries, cids, corpus, bounds):
        near = queries @ centers.T.astype(np.float32)
        reads = near >= np.partition(near, -probes, axis=1)[:, -probes, None]
        bar = np.full(len(queries), -np.inf, np.float32)
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        pending = 0
        for place, start, end in bounds:
            rows = np.arange(len(queries)) if place is None else np.flatnonzero(reads[:, place])
            scores = queries[rows] @ corpus[start:end].T
            if place is None and end - start > most + 1:
                bar = np.partition(scores, -most - 1, axis=1)[:, -most - 1]
            hit = np.flatnonzero(scores >= bar[rows, None] if place is None else scores > bar[rows, None])
            q, c = rows[hit // (end - start)], start + hit % (end - start)
            score = scores.ravel()[hit]
            if exclude_self:
                other = qids[q] != cids[c]
                q, c, score = q[other], c[other], score[other]
            kept.append((q, c, score))
            pending += len(q)
            if pending > 4 * most * len(queries) or end == len(corpus):
                q, c, score = map(np.concatenate, zip(*kept))
                q, c, score, _ = _best_k(q, c, score, score, most)
                kept, pending = [(q, c, score)], 0
                full = np.flatnonzero(np.bincount(q, minlength=len(queries)) == most)
                bar[full] = np.maximum(bar[full], score[np.searchsorted(q, full, "right") - 1])
        return kept[0][:2]

    def score(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return pd.DataFrame({c: [] for c in CANDIDATE_SCHEMA.fieldNames()})
        lists = cdf["c_list"].to_numpy()
        order = np.r_[:min(STEP, len(cdf)), STEP + np.argsort(lists[STEP:], kind="stable")]
        lists, cids, cnorm = lists[order], cdf["c_id"].to_numpy(np.int64)[order], cdf["c_norm"].to_numpy()[order]
        given = np.stack(cdf["c_vec"].to_numpy())[order]
        corpus = (given / cnorm[:, None]).astype(np.float32)
        cuts = np.r_[STEP + np.flatnonzero(np.diff(lists[STEP:], prepend=-1)), len(lists)]
        bounds = [(None, 0, min(STEP, len(lists)))] + [
            (lists[start], at, min(at + STEP, end)) for start, end in zip(cuts[:-1], cuts[1:]) for at in range(start, end, STEP)]
        found = []
        for start in range(0, len(qdf), BLOCK_ROWS):
            part = qdf.iloc[start:start + BLOCK_ROWS]
            qids, exact = part["q_id"].to_numpy(np.int64), _unit_matrix(part["q_vec"], part["q_norm"])
            q, c = search(qids, exact.astype(np.float32), cids, corpus, bounds)
            cosine = np.einsum("nd,nd->n", exact[q], given[c].astype(np.float64) / cnorm[c, None])
            q, c, cosine, rkey = _best_k(q, cids[c], cosine, np.round(cosine, SCORE_DECIMALS), k)
            found.append(pd.DataFrame({"query_id": qids[q], "event_id": c, "score": cosine, "rkey": rkey}))
        return pd.concat(found)

    return score


def nearest(queries: DataFrame | None, corpus: DataFrame, k: int, list_rows: int = 128, recall: float = 0.97,
            part_rows: int = PART_ROWS) -> DataFrame:
    """About the top ``k`` corpus rows per query, with exact scores: ``query_id, rank, event_id, score``.

    The corpus is indexed as lists of similar vectors: the rows around each of up to ``MOST_LISTS``
    sampled ones. How many of its nearest lists a query has to read is measured for ``AUDITED``
    corpus rows, whose exact neighbours are found first: so many that they hold the share ``recall``
    of these. With ``queries=None`` the corpus is matched against itself, never a row with itself.

    Lists are gathered in parts of about ``part_rows`` rows. A query is sent once to each part, not
    to each of its lists, and picks them there.
    """
    spark, alone = corpus.sparkSession, queries is None
    ensure_checkpoint_dir(spark)
    corpus = corpus.checkpoint()
    n = corpus.count()
    sample = corpus.orderBy(F.xxhash64("id"), "id").limit(min(MOST_LISTS, -(-n // list_rows))).collect()
    if not sample:
        return exact_top_k(spark, corpus if alone else queries, corpus, k)
    centers = _unit_matrix([r.vec for r in sample], [r.norm for r in sample])
    listed = corpus.withColumn("list", F.get(_list_order(centers, 1)("vec"), F.lit(0))).checkpoint()

    audited = corpus.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED)
    true = exact_top_k(spark, audited, corpus, k, exclude_self=True).select(F.col("query_id").alias("id"), "event_id")
    place = F.array_position("order", F.col("list"))
    needed = (true.join(audited.select("id", _list_order(centers, len(centers))("vec").alias("order")), "id")
              .join(listed.select(F.col("id").alias("event_id"), "list"), "event_id").agg(F.percentile(place, recall)).first()[0])
    probes = int(np.ceil(needed)) if needed is not None else len(centers)

    asked = corpus if alone else queries
    n_asked, parts = n if alone else asked.count(), -(-n // part_rows)
    # Blocks of queries are as large as parts, or smaller while tasks are few.
    blocks = max(-(-n_asked // part_rows), min(-(-n_asked // BLOCK_ROWS), -(-2 * spark.sparkContext.defaultParallelism // parts)), 1)
    sizes = listed.groupBy("list").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.withColumn("before", F.sum("rows").over(Window.orderBy("list")) - F.col("rows"))
    part = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), F.col("rows"))) / part_rows)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))

    q = asked.select(F.col("id").alias("q_id"), F.col("vec").alias("q_vec"), F.col("norm").alias("q_norm"),
                     F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), every(parts).alias("part"))
    c = listed.join(sizes, "list").select(F.col("id").alias("c_id"), F.col("vec").alias("c_vec"), F.col("norm").alias("c_norm"),
                                          F.col("list").alias("c_list"), part.alias("part"), every(blocks).alias("block"))
    found = q.groupBy("block", "part").cogroup(c.groupBy("block", "part")).applyInPandas(
        _list_scorer(centers, probes, k, alone), CANDIDATE_SCHEMA)
    return _rank(found, k).select("query_id", "rank", "event_id", "score")


def _cosine_sql(a: str, b: str) -> str:
    return (f"list_dot_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[])) / "
            f"(sqrt(list_dot_product(CAST({a} AS DOUBLE[]), CAST({a} AS DOUBLE[]))) * "
            f"sqrt(list_dot_product(CAST({b} AS DOUBLE[]), CAST({b} AS DOUBLE[]))))")


_CURRENT_SQL = """
SELECT event_id, model, embedding, timezone('UTC', embedded_at) AS embedded_at,
       sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS norm
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY embedded_at DESC, model DESC) AS rn
      FROM event_vectors) WHERE rn = 1
"""

# What vector_collection_load returns.
VECTOR_COLLECTION_LOAD_SQL = _CURRENT_SQL

# What vector_top_k returns for k 10.
VECTOR_TOP_K_SQL = f"""
WITH c AS (SELECT event_id, embedding FROM ({_CURRENT_SQL}) WHERE norm > 0),
q AS (SELECT query_id, embedding FROM search_queries
      WHERE sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) > 0),
s AS (SELECT q.query_id, c.event_id, {_cosine_sql('q.embedding', 'c.embedding')} AS score FROM q, c),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, event_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, event_id, score FROM r WHERE rank <= 10
"""

# What semantic_event_search returns for k 5.
SEMANTIC_EVENT_SEARCH_SQL = f"""
WITH c AS (SELECT v.event_id, v.embedding, g.title, g.start_time
           FROM ({_CURRENT_SQL}) v JOIN gatherings g ON g.id = v.event_id
           WHERE v.norm > 0 AND g.status = 'published' AND g.is_public),
q AS (SELECT query_id, embedding, asked_at FROM search_queries
      WHERE sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) > 0),
s AS (SELECT q.query_id, c.event_id, c.title, c.start_time, {_cosine_sql('q.embedding', 'c.embedding')} AS score
      FROM q JOIN c ON c.start_time >= q.asked_at),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, event_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, event_id, title, timezone('UTC', start_time) AS start_time, score
FROM r WHERE rank <= 5
"""
