"""Token ids and counts against the vocabularies' own library, on texts made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

from eventlake.llm import bpe, token_counts

PARTS = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "THE", "9", "é", "日", "😀", " ", "\x85", "\x1c", "!",
         "<|endoftext|>", "<|end", "́", "ß", "İ", "ΑΣ", "½", "　", "\x00", "\r\n", "'S"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(3000)]
    return [None, "", "", "a" * 40_000, " " * 900 + "b", "ab!c" * 3000, *made]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def test_encoding_matches_library_and_decodes_to_the_text(spark, vocabularies, texts):
    definition = vocabularies["byte_bpe_50k.json"]
    library = Tokenizer.from_str(definition)
    got = rows(spark, texts).select("doc_id", bpe.encode("text", definition).alias("ids")).select(
        "doc_id", "ids", bpe.decode("ids", definition).alias("back")).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.back == text


def test_decoding_odd_ids(spark, vocabularies):
    ids = spark.createDataFrame([([],), (None,), ([10**6, 39],), ([222],)], "ids array<int>")
    got = [r.t for r in ids.coalesce(1).select(bpe.decode("ids", vocabularies["byte_bpe_50k.json"]).alias("t")).collect()]
    assert got == ["", None, "H", "�"]


def test_counts_match_library(spark, vocabularies, texts):
    definition = vocabularies["word_bpe_49k.json"]
    library = Tokenizer.from_str(definition)
    got = rows(spark, texts).select("doc_id", token_counts.count_tokens("text", definition).alias("n")).collect()
    for r in got:
        assert r.n == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
