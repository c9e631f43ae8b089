"""Vector operators against brute force, on vectors made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import url_filter, vector_dedup, vector_search
from eventlake.functions.graphs import components


def clustered(seed, n=900, width=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 3, width))
    near = centres[rng.integers(0, 12, n // 3)] + rng.normal(size=(n // 3, width)) * 0.03
    return np.concatenate([centres, near, np.repeat(centres[:1], n // 3, axis=0)])


ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15]


def test_near_duplicates_match_brute_force(spark):
    vectors = clustered(1)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(10_000 + i, v, "x") for i, v in enumerate(ODD)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string").repartition(3)).collect()}
    assert len(got) == len(rows)
    unit = vector_dedup.unit(vectors)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root, len(root)).min(1))
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.98 * linked.sum()
    assert np.mean([got[i].component_id == root[i] for i in range(len(vectors))]) > 0.98
    for i in range(len(ODD)):
        assert tuple(got[10_000 + i]) == (10_000 + i, 0, 10_000 + i, True)


def test_top_k_matches_brute_force(spark):
    vectors = np.floor(clustered(2) * 50).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 16), (99_950, None)]
    corpus = spark.createDataFrame(rows, "id long, v array<long>")
    got = vector_search.top_k(corpus, corpus.where("id % 50 = 0")).collect()
    expected = []
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("n", [0, 3])
def test_top_k_of_few_rows(spark, n):
    corpus = spark.createDataFrame([(i, [i, 1]) for i in range(n)], "id long, v array<long>")
    assert vector_search.top_k(corpus, corpus).count() == n * (n - 1)


def test_near_duplicates_of_no_rows(spark):
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40, 70)] + [(5, i) for i in range(6, 30)] + [(3, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 40 for i in range(40, 71)}, **{i: 5 for i in range(5, 30)}}


def test_urls_follow_rules_then_words(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "net/": "block"}
    urls = [None, "no scheme", "HTTP://A.B.COM", "http://a.com/x/", "http://BAD.com/x/1?y#z", "http://sub.bad.com/x/", "http://notbad.com/x/"]
    urls += [f"http://www.spamshop{i}.net/buy/{i}" for i in range(20)] + [f"http://goodnews{i}.com/read/{i}" for i in range(20)]
    urls += ["http://spamspam.org/buy/7", "http://newsnews.org/read/7"]
    rows = [(i, u, "spam shop good news spam news" if i else None) for i, u in enumerate(urls)]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.b.com", "", None), ("a.com", "/x/", "com/"), ("bad.com", "/x/1", "bad.com/x/"),
        ("sub.bad.com", "/x/", "bad.com/x/"), ("notbad.com", "/x/", "com/")]
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == ("block", "allow")


def test_rare_url_tokens_count_too(spark):
    pages = spark.range(61_000).selectExpr("id page_id", "concat('http://a.com/', if(id < 30000, 'b', 'g'), '/t', id, '/t', id) url", "'' html")
    rare = [(-1, "http://a.com/b/telling", ""), (-2, "http://o.com.org/telling", ""), (-3, "http://o.com.org/", ""), (-4, "http://o.com.org/telling", "")]
    got = url_filter.judge(pages.union(spark.createDataFrame(rare, pages.schema)), {"a.com/b/": "block", "a.com/g/": "allow"})
    assert got.count() == 61_004
    assert {r.page_id: r.verdict for r in got.where("page_id < 0").collect()} == {-1: "block", -2: "block", -3: "allow", -4: "block"}


def test_rare_words_split_hosts(spark):
    letters = "translate(cast(id as string), '0123456789', 'bcdfghjklm')"
    texts = spark.range(60_000).selectExpr(f"concat({letters}, ' ', {letters}, if(id = 7, ' zebra', '')) text")
    costs, highest = url_filter.word_costs(texts, spark.createDataFrame([("thezebra.z",), ("",)], "host string"))
    assert set(costs) == {"zebra", "h", "b"} and costs["zebra"] == highest
    assert url_filter.split_word("thezebra", costs, highest) == ["t", "h", "e", "zebra"]


def test_names_split_into_likely_words():
    assert url_filter.split_word("goodnewsq", {"good": 2.0, "news": 2.0, "new": 2.5, "go": 3.0}) == ["good", "news", "q"]


@pytest.mark.parametrize("shard", [100_000, 150])
def test_near_duplicates_across_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_dedup, "SHARD", shard)
    monkeypatch.setattr(vector_dedup, "QUERY_BLOCK", 200)
    vectors = np.random.default_rng(7).normal(size=(300, 24))
    vectors = np.concatenate([vectors, vectors[:150] + np.random.default_rng(8).normal(size=(150, 24)) * 0.05])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(rows).collect()}
    assert got == {i: (int(i < 150 or i >= 300), i - 300 if i >= 300 else i) for i in range(450)}


def test_every_graph_has_a_measured_beam():
    vectors = vector_dedup.unit(np.random.default_rng(5).normal(size=(3000, 32)))
    graph = vector_dedup.Graph(vectors.astype(np.float32))
    assert vector_dedup.BEAM <= vector_dedup.measured_beam(graph, vectors, 0.95) < 3000


def test_graphs_travel_in_small_rows_without_copies_of_their_vectors(monkeypatch):
    monkeypatch.setattr(vector_dedup, "PIECE", 50_000)
    vectors = np.random.default_rng(6).normal(size=(2000, 32)).astype(np.float32)
    shard = pa.table({"s": pa.array([0] * 2000, pa.int32()), "id": range(2000), "v": list(vectors)})
    rows = vector_dedup.build(shard, 0.95, np.float32)
    assert max(map(len, rows["graph"].to_pylist())) <= 50_000
    assert rows["graph"].nbytes < 2.5 * vectors.nbytes
    twins = pa.table({"id": range(2000, 4000), "v": list(vectors)})
    found = vector_dedup.look_up(rows.take(list(range(len(rows)))[::-1]), twins, 0.95)
    assert dict(zip(*map(pa.ChunkedArray.to_pylist, found.columns))) == {i: i % 2000 for i in range(4000)}


def test_large_groups_are_connected_without_listing_their_pairs():
    near = vector_dedup.unit(np.random.default_rng(9).normal(size=(3, 16)))[np.arange(1500) % 3]
    ids = np.arange(1500)
    links = vector_dedup.crowded_links(ids, near, ids + 5000, near, 0.95)
    assert sum(len(node) for node, _ in links) <= 9 * len(ids)
    node, root = vector_dedup.local_roots(*map(np.concatenate, zip(*links)))
    assert len(node) == 3000 and (root == np.where(node < 5000, node, node - 5000) % 3).all()
