"""Differences between sources against brute force, on documents made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlake.llm import source_divergence

SCHEMA = "text string, lang string, source string, value long, rank int, term string"


def expected(rows, least, listed):
    """The same comparison word by word."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = Counter()
        for (other, _), c in counts.items():
            whole.update(c if other == lang else {})

        def price(c, t):
            return 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept))

        own = counts[lang, source]
        parts = {"pair": {s: sum(abs(price(own, t) - price(c, t)) for t in kept)
                          for (other, s), c in counts.items() if other == lang and s != source},
                 "term": {t: price(own, t) - price(whole, t) for t in kept if own[t] and price(own, t) > price(whole, t)}}
        for part, values in parts.items():
            order = sorted(values, key=lambda i: (-values[i], i.encode()))
            result |= {(lang, source, part, i, values[i], k + 1) for k, i in enumerate(order[:listed if part == "term" else None])}
    return result


@pytest.mark.parametrize("sources,words", [(64, 4096), (3, 7)])
def test_matches_brute_force(spark, monkeypatch, sources, words):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", sources)
    monkeypatch.setattr(source_divergence, "TILE_WORDS", words)
    draw = random.Random(5)
    vocabulary = [a + b for a in ("Ba", "dé", "ÉF", "go", "语", "z") for b in ("r", "st", "K", "ñ")]
    rows = []
    for i in range(400):
        some = draw.sample(vocabulary, 5) if i % 3 else vocabulary[:4]
        rows.append((" ,7_".join(draw.choices(some, k=draw.randrange(12))), draw.choice(["en", "fr", None]), f"s{min(i % 11, i % 7)}"))
    rows += [(None, "en", None), ("", "xx", "empty"), ("only\x00once", "xx", "b"), ("Go go GO", "fr", "s0")] * 2
    got = source_divergence.divergence(spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA).repartition(4), 6, 4)
    found = list(map(tuple, got.collect()))
    assert len(found) == len(set(found)) and set(found) == expected(rows, 6, 4)


def test_quadrants_add_up_to_all_differences():
    draw = np.random.default_rng(1)
    for rows, columns, filled in [(3, 1, 1), (70, 900, 300), (16, 64, 0), (9, 5000, 40)]:
        sides = []
        for _ in range(2):
            empty = draw.integers(1, 9, rows)
            row, column = draw.integers(0, rows, filled), draw.integers(0, columns, filled)
            cells = np.repeat(empty[:, None], columns, 1)
            price = draw.integers(10, 99, filled)
            cells[row, column] = price
            tree = source_divergence.Quadrants(source_divergence.padded(rows, 8), source_divergence.padded(columns, 64),
                                               row, column, cells[row, column], empty)
            sides.append((tree, cells))
        (a, x), (b, y) = sides
        got = source_divergence.differences(a, b, columns)[:rows, :rows]
        assert (got == np.abs(x[:, None] - y[None]).sum(2)).all()


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(source_divergence, "STEP", 10)
    text = "Één lang woord, and many a short one".encode() * 40
    assert [w for some in source_divergence.words(text) for w in some] == text.translate(source_divergence.WORD_BYTES).split()


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
