"""Archives are written, read back and merged, on captures made up for the test."""

import datetime as dt
import gzip
import hashlib
import random

import pytest

from eventlake.llm import warc

SCHEMA = "id long, url string, date timestamp, payload string, digest string, value string"


def at(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


@pytest.mark.parametrize("archive,entries", [(32 << 20, 250_000), (3_000, 20)])
def test_archives_round_trip(spark, tmp_path, monkeypatch, archive, entries):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive)
    monkeypatch.setattr(warc, "MERGED_ENTRIES", entries)
    long, tricky = "é" * 60, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    payloads = [None, "", "short", "short", long, tricky, long, tricky, "y" * 99, "y" * 99, "z" * 100, "z" * 100, "\r\n\r\n"]
    urls = ["http://www.b.org/x?y", "HTTPS://A.B.org/", None, "no scheme", "http://a.com/two\r\nlines: here", "http://é.fr/ü"]
    rows = [(i, urls[i % 6], at(i * 7 % 5), p, "d", "v") for i, p in enumerate(payloads * 4)]
    rows += [(None, urls[0], None, long, "d", "v"), rows[4], rows[45]]
    folder = str(tmp_path)
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{folder}/archives")
    got = warc.capture_history(spark, f"{folder}/archives", f"{folder}/runs").collect()
    firsts = {}
    for i, _, _, p, *_ in rows:
        if i is not None and len((p or "").encode()) >= 100:
            firsts[p] = min(i, firsts.get(p, i))
    expected = []
    for i, _, _, p, *_ in rows:
        first = firsts.get(p) if i is not None else None
        first = None if first == i else first
        raw = (p or "").encode()
        expected.append((i, "response" if first is None else "revisit", first, len(raw), hashlib.sha256(raw).hexdigest()))
    assert sorted(map(repr, ((r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got))) == sorted(map(repr, expected))
    keys = [warc.order((r.key, r.date, r.id)) for r in got]
    assert keys == sorted(keys)
    assert {r.key for r in got if r.id == 1} == {"org,b,a)/"}
    for r in got[::7]:
        content = gzip.open(r.archive.removeprefix("file:")).read()[r.offset:]
        assert content.startswith(b"WARC/1.1\r\n") and content[r.length:].startswith(b"\r\n\r\n")


def test_runs_merge_in_order():
    draw = random.Random(3)
    for k in (0, 1, 2, 3, 8, 13):
        runs = [sorted((draw.randrange(50), i) for i in range(draw.randrange(20))) for _ in range(k)]
        assert list(warc.merged(runs)) == sorted(e for run in runs for e in run)


def test_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    assert warc.capture_history(spark, f"{tmp_path}/archives", f"{tmp_path}/runs").count() == 0
