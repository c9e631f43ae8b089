import pytest
from helpers import assert_same_rows, duck

from eventlake.operators import keywords, statements
from eventlake.plans import sales, vectors


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_statements_match_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(sales.account_statements(spark, base), duck(base), statements.ACCOUNT_STATEMENTS_SQL) > 0


@pytest.mark.parametrize("sf", ["sf01", "odd"])
def test_keyword_search_matches_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(vectors.keyword_event_search(spark, base), duck(base), keywords.KEYWORD_EVENT_SEARCH_SQL) > 0


def test_case_order_and_repeated_words_do_not_matter(spark):
    events = spark.createDataFrame([(1, "Jazz night", None, "Café jazz"), (2, None, None, None), (3, "jazz", "Night", "x"), (4, "cafe", "", "")],
                                   "id long, title string, location string, description string")
    queries = spark.createDataFrame([(1, "jazz CAFÉ"), (2, "café, Jazz jazz!"), (3, None), (4, "unheard")], "query_id long, text string")
    got = {}
    for r in keywords.keyword_event_search(queries, events).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.event_id, r.score))
    assert set(got) == {1, 2} and got[1] == got[2] and [e for _, e, _ in got[1]] == [1, 3]


def test_blocks_of_queries_and_events_give_the_same_search(spark):
    texts = ["jazz night", "night market", "jazz jazz brunch", "poetry", None, "late night jazz", "market", "jazz night"]
    events = spark.createDataFrame([(i, t, None, "doors open") for i, t in enumerate(texts)], "id long, title string, location string, description string")
    queries = spark.createDataFrame(list(enumerate(["jazz", "night market", "open doors", "", "poetry night"])), "query_id long, text string")
    whole, dealt = ([tuple(r) for r in keywords.keyword_event_search(queries, events, 3, *blocks).orderBy("query_id", "rank").collect()]
                    for blocks in ((), (2, 3)))
    assert whole == dealt
    assert [(q, e) for q, _, e, _ in whole if q == 2] == [(2, 4), (2, 3), (2, 6)]
