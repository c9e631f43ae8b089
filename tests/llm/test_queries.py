"""Queries over whole tables and the pipeline's stages, against the libraries and plain Python."""

import hashlib
import os

import pytest

tokenizers = pytest.importorskip("tokenizers")

import corpus_pipeline
from eventlake.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def library(name):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_encoded_documents_match_the_library(spark, odd):
    known, tokenizer = texts(spark, odd), library("byte_bpe_50k.json")
    got = {r.doc_id: tuple(r)[1:] for r in queries.encoded_documents(spark, odd).collect()}
    expected = {}
    for i, text in known.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected[i] = len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))
    assert got == expected


def test_counted_tokens_match_the_library(spark, odd):
    known, tokenizer = texts(spark, odd), library("word_bpe_49k.json")
    got = {r.doc_id: tuple(r)[1:] for r in queries.counted_tokens(spark, odd).collect()}
    sizes = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in known.items()}
    assert got == {i: (len(known[i].encode()), n, n > 2048) for i, n in sizes.items()}


def test_archives_hold_every_page(spark, odd):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    firsts = {}
    for i in sorted(pages):
        firsts.setdefault(pages[i], i)
    got = {r.page_id: tuple(r)[1:5] for r in queries.archived_pages(spark, odd).collect()}
    for i, html in pages.items():
        first = firsts[html] if len(html.encode()) >= 100 else i
        assert got.pop(i) == (len(html.encode()), sha(html), *(("response", None) if first == i else ("revisit", first)))
    assert not got


def test_each_stage_works_on_what_the_last_one_kept(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if name != "BPE encoding":
            assert docs.columns == columns
        if name == "n-gram similarity join":
            assert docs.where("length(text) > 200").groupBy("text").count().where("count > 1").isEmpty()
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5] > 0
    assert docs.where("not intact").isEmpty()
