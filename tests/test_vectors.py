import tracemalloc

import numpy as np
import pandas as pd
import pytest
from helpers import assert_same_rows, duck

from eventlake.operators import vectors as ops
from eventlake.plans import vectors
from eventlake.sources.tables import Tables


@pytest.mark.parametrize("name", ["vector_collection_load", "vector_top_k", "semantic_event_search"])
def test_matches_sql(spark, sf01, name):
    df = getattr(vectors, name)(spark, sf01)
    assert assert_same_rows(df, duck(sf01), getattr(ops, f"{name.upper()}_SQL"), tol=1e-6) > 0


def _brute(spark, base):
    """Exact cosine top lists computed in NumPy on the driver, for checking only."""
    t = Tables(spark, base)
    corpus = ops.searchable(ops.current_vectors(t.event_vectors), "event_id").collect()
    ids = np.array([r.id for r in corpus])
    mat = np.array([np.array(r.vec, dtype=np.float64) / r.norm for r in corpus])
    return ids, mat


def _recall(got, ids, mat, queries, k, exclude_self):
    hits, total = 0, 0
    for qid, qvec in queries.items():
        sims = np.round(mat @ qvec, 9)
        if exclude_self:
            sims = np.where(ids == qid, -np.inf, sims)
        kth = np.sort(sims)[::-1][k - 1]
        allowed = set(ids[sims >= kth])
        mine = got.get(qid, [])
        hits += sum(1 for e in mine if e in allowed)
        total += min(k, len(ids) - (1 if exclude_self else 0))
    return hits / total


@pytest.mark.parametrize("sf", ["sf01", "sf0.1"])
def test_similar_events_recall_and_exact_scores(spark, request, sf):
    base = request.getfixturevalue(sf) if sf == "sf01" else request.getfixturevalue("sf01").replace("sf0.01", "sf0.1")
    ids, mat = _brute(spark, base)
    rows = vectors.similar_events(spark, base).collect()
    got = {}
    pos = {e: i for i, e in enumerate(ids)}
    for r in rows:
        got.setdefault(r.event_id, []).append(r.neighbor_id)
        assert r.neighbor_id != r.event_id
        assert abs(r.score - float(mat[pos[r.event_id]] @ mat[pos[r.neighbor_id]])) < 1e-6
    assert all(len(v) == len(set(v)) for v in got.values())
    assert set(got) == set(ids)
    queries = {e: mat[pos[e]] for e in ids}
    assert _recall(got, ids, mat, queries, 5, exclude_self=True) >= 0.9


def test_approx_vector_top_k_recall(spark, sf01):
    base = sf01.replace("sf0.01", "sf0.1")
    ids, mat = _brute(spark, base)
    t = Tables(spark, base)
    qs = {r.id: np.array(r.vec, dtype=np.float64) / r.norm
          for r in ops.searchable(t.search_queries, "query_id").collect()}
    rows = vectors.approx_vector_top_k(spark, base).collect()
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append(r.event_id)
    assert set(got) == set(qs)
    assert _recall(got, ids, mat, qs, 10, exclude_self=False) >= 0.9


def test_exact_top_k_in_blocks_equals_one_block(spark, sf01):
    t = Tables(spark, sf01)
    corpus = ops.searchable(ops.current_vectors(t.event_vectors), "event_id")
    queries = ops.searchable(t.search_queries, "query_id")
    one = ops.exact_top_k(spark, queries, corpus, 10).collect()
    many = ops.exact_top_k(spark, queries, corpus, 10, block_rows=7, chunk=50).collect()
    assert sorted((r.query_id, r.rank, r.event_id) for r in one) == \
        sorted((r.query_id, r.rank, r.event_id) for r in many)


def test_nearest_scores_exactly(spark, sf01):
    t = Tables(spark, sf01)
    corpus = ops.searchable(ops.current_vectors(t.event_vectors), "event_id")
    ids, mat = _brute(spark, sf01)
    pos = {e: i for i, e in enumerate(ids)}
    rows = ops.nearest(None, corpus, 5).collect()
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append(r.event_id)
        assert r.event_id != r.query_id
        assert abs(r.score - float(mat[pos[r.query_id]] @ mat[pos[r.event_id]])) < 1e-6
    queries = {e: mat[pos[e]] for e in ids}
    assert _recall(got, ids, mat, queries, 5, exclude_self=True) >= 0.9


def test_self_matching_in_a_single_cell_equals_brute_force(spark, sf001):
    ids, mat = _brute(spark, sf001)
    pos = {e: i for i, e in enumerate(ids)}
    rows = vectors.similar_events(spark, sf001).collect()
    got = {}
    for r in rows:
        got.setdefault(r.event_id, []).append((r.rank, r.neighbor_id))
    for e, lst in got.items():
        sims = np.round(mat @ mat[pos[e]], 9)
        sims[pos[e]] = -np.inf
        order = sorted(range(len(ids)), key=lambda i: (-sims[i], ids[i]))[:5]
        assert [n for _, n in sorted(lst)] == [int(ids[i]) for i in order]
    assert set(got) == set(int(i) for i in ids)


def test_empty_corpus_gives_no_rows(spark, sf001):
    t = Tables(spark, sf001)
    corpus = ops.searchable(ops.current_vectors(t.event_vectors), "event_id").where("false")
    queries = ops.searchable(t.search_queries, "query_id")
    assert ops.nearest(queries, corpus, 5).count() == 0
    assert ops.exact_top_k(spark, queries, corpus, 5).count() == 0


def test_each_query_goes_once_to_a_part_of_the_corpus(spark, sf01):
    t = Tables(spark, sf01)
    corpus = ops.searchable(ops.current_vectors(t.event_vectors), "event_id")
    ids, mat = _brute(spark, sf01)
    got = {}
    found = ops.nearest(None, corpus, 5, list_rows=8, part_rows=100)
    for r in found.collect():
        got.setdefault(r.query_id, []).append(r.event_id)
    assert all(len(set(v)) == 5 for v in got.values())
    assert _recall(got, ids, mat, {e: mat[i] for i, e in enumerate(ids)}, 5, exclude_self=True) >= 0.9


def test_finding_lists_takes_little_memory(spark):
    centers = np.random.default_rng(1).normal(size=(2048, 8))
    rows = pd.Series(list(np.random.default_rng(2).normal(size=(10_000, 8)).astype(np.float32)))
    tracemalloc.start()
    nearest = ops._list_order(centers, 1).func(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [int(x[0]) for x in nearest[:50]] == [int(np.argmax(centers @ v)) for v in rows[:50]]
    assert peak < 60 << 20
