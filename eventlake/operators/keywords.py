"""Keyword search over events: BM25 scores of the words that a query and an event share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.frames import top_k_per_group

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How soon further occurrences of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Scores that are equal in these steps count as equal.
STEP = 1e-9


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, combining marks and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores a block of queries (terms, words) against a block of events (word, event_id, weight) and
    keeps the ``k`` best events of each query. It holds one score per event, never one per pair."""
    def best(queries: pa.Table, found: pa.Table) -> pa.Table:
        found = found.take(pc.sort_indices(found["event_id"], null_placement="at_start"))
        events = found["event_id"].combine_chunks().dictionary_encode("encode")  # numbered by ascending id
        coded = found["word"].combine_chunks().dictionary_encode()
        numbers = coded.indices.to_numpy()
        rows = np.argsort(numbers, kind="stable")
        holders = dict(zip(coded.dictionary.to_pylist(), np.split(rows, np.flatnonzero(np.diff(numbers[rows])) + 1)))
        event, weight = events.indices.to_numpy(), found["weight"].to_numpy()
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for i, words_ in enumerate(queries["words"].to_pylist()):
            score = np.zeros(len(events.dictionary))
            for word in words_:
                held = holders.get(word["word"], rows[:0])
                np.add.at(score, event[held], word["rarity"] * weight[held])
            some = np.flatnonzero(score)
            steps = np.floor(score[some] / STEP + 0.5).astype(np.int64)
            first = np.lexsort((some, -steps))[:k]
            kept.append((np.full(len(first), i), some[first], steps[first], score[some[first]]))
        query, at, steps, score = map(np.concatenate, zip(*kept))
        return pa.table({"terms": queries["terms"].take(pa.array(query)), "event_id": events.dictionary.take(pa.array(at)),
                         "steps": steps, "score": score})

    return best


def keyword_event_search(queries: DataFrame, gatherings: DataFrame, k: int = 10,
                         query_block: int = 4096, event_block: int = 32_768) -> DataFrame:
    """The ``k`` events whose title, location and description match each search query's words best.

    Only words that some query holds are kept of the events, and queries of the same words are
    answered once. Equal scores (to nine decimals) go to the smaller event id. Both sides are dealt
    into blocks, and each pair of blocks meets in one task of bounded size, whatever words are common.
    """
    asked = queries.select("query_id", F.array_sort(F.array_distinct(words(F.coalesce("text", F.lit(""))))).alias("words"))
    asked = asked.select("query_id", "words", F.array_join("words", " ").alias("terms"))
    terms = asked.select("terms", "words").distinct().select("terms", F.explode("words").alias("word"))
    texts = gatherings.select(F.col("id").alias("event_id"), words(F.concat_ws(" ", "title", "location", "description")).alias("words"))
    corpus = texts.agg(F.count(F.lit(1)).alias("events"), F.avg(F.size("words")).alias("mean_length"))
    found = (texts.select("event_id", F.size("words").alias("length"), F.explode("words").alias("word"))
             .join(terms.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "event_id", "length").agg(F.count(F.lit(1)).alias("times")))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (corpus.select("events").scalar() - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative = F.col("length") / corpus.select("mean_length").scalar()
    weight = F.col("times") / (F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    weighed = terms.join(holders.select("word", rarity.alias("rarity")), "word").groupBy("terms").agg(
        F.array_sort(F.collect_list(F.struct("word", "rarity"))).alias("words"))
    parts = {"query_part": asked.select("terms").distinct().count() // query_block + 1, "event_part": gatherings.count() // event_block + 1}

    def dealt(rows: DataFrame, own: str, key: str, other: str) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1)))).repartition(
            parts["query_part"] * parts["event_part"], *parts)

    scores = dealt(weighed, "query_part", "terms", "event_part").groupBy(*parts).cogroup(
        dealt(found.select("word", "event_id", weight.alias("weight")), "event_part", "event_id", "query_part").groupBy(*parts)
    ).applyInArrow(best_of_block(k), "terms string, event_id long, steps long, score double")
    best = top_k_per_group(scores, ["terms"], k, [F.col("steps").desc(), F.col("event_id")], "event_id")
    return asked.join(best, "terms").select("query_id", "rank", "event_id", "score")


# What keyword_event_search returns.
KEYWORD_EVENT_SEARCH_SQL = r"""
WITH e AS (SELECT id AS event_id, regexp_extract_all(lower(concat_ws(' ', title, location, description)), '[\p{L}\p{M}\p{Nd}]+') AS words
           FROM gatherings),
c AS (SELECT COUNT(*) AS events, AVG(len(words)) AS mean_length FROM e),
w AS (SELECT event_id, word, len(words) AS length, COUNT(*) AS times FROM e, unnest(words) u(word) GROUP BY ALL),
h AS (SELECT word, COUNT(*) AS holders FROM w GROUP BY 1),
q AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM search_queries),
s AS (SELECT query_id, event_id, SUM(ln(1 + (events - holders + 0.5::DOUBLE) / (holders + 0.5::DOUBLE)) * times
                                     / (times + 1.2::DOUBLE * (0.25 + 0.75::DOUBLE * length / mean_length))) AS score
      FROM q JOIN w USING (word) JOIN h USING (word), c GROUP BY 1, 2),
r AS (SELECT query_id, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, event_id) AS rank, event_id, score FROM s)
SELECT * FROM r WHERE rank <= 10
"""
