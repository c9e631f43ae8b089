"""Web captures as WARC archives, and their history by URL.

Spark's text writer stores one record per row; the blank lines that end a WARC record are its line
separator. Archives are indexed one by one, which gives runs sorted by URL key, time and id. To put
all captures in one global order, the runs are cut at common borders and the parts that fall
between two borders are merged by a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
END = (BREAK * 2).encode()
ID_PREFIX = "urn:capture:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads shorter than this are stored again rather than referred to.
LEAST_BYTES = 100
ARCHIVE_BYTES, MERGED_ENTRIES, SALTS = 32 << 20, 250_000, 16
INDEX = ("key string, date string, id long, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, archive string, offset long, length long, place int")


def digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def revisits(captures: DataFrame) -> DataFrame:
    """Captures whose payload another one of smaller id holds too, with that id as refers_to."""
    known = captures.where(F.octet_length("payload") >= LEAST_BYTES).select("id", digest(F.col("payload")).alias("digest"))
    first = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("id").alias("n")).where("n > 1").drop("n")
    # A payload that very many captures share is dealt over several tasks.
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = known.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(first, ["digest", "salt"]).where("id > refers_to").select("id", "digest", "refers_to").distinct()


def record(captures: DataFrame) -> Column:
    """The text of a record, without the blank lines after it."""
    def lines(*fields: tuple[str, Column]) -> Column:
        # A field without a value is left out, since concat gives null.
        return F.concat_ws(BREAK, *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields])

    payload, again = F.col("payload"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length(payload))), F.lit(BREAK * 2))
    block = F.when(again, http).otherwise(F.concat(http, payload))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    header = lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.coalesce(date, F.lit("1970-01-01T00:00:00.000000Z"))),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest(payload))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit(f"WARC/1.1{BREAK}"), header, F.lit(BREAK * 2), block)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write captures (id bigint, url string, date timestamp, payload string) as compressed WARC files
    of about ARCHIVE_BYTES of text in a new folder; further columns are ignored.

    Of captures with equal payloads, that of the smallest id is a response and the others revisit
    it. Captures without an id, repeated rows of that smallest id, and short payloads are always
    responses. A null payload counts as empty, a null date as 1970; a null URL has no field.
    """
    captures = captures.select("id", "url", "date", F.coalesce("payload", F.lit("")).alias("payload"))
    size = captures.agg(F.count("*").alias("n"), F.sum(F.octet_length("payload").cast("long") + 600).alias("bytes")).first()
    known = captures.withColumn("digest", digest(F.col("payload"))).join(revisits(captures), ["id", "digest"], "left")
    (known.select(record(known).alias("value")).write.option("lineSep", BREAK * 2)
     .option("maxRecordsPerFile", size.n * ARCHIVE_BYTES // (size.bytes or 1) + 1).text(folder, compression="gzip"))


def url_key(url: str) -> str:
    """The host's names from the top domain down, then the rest: captures of a site sort together."""
    host, rest = re.fullmatch(r"(?s)(?:[^:/?#]+://)?([^/?#]*)(.*)", url).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def scan(archive: str, content: bytes) -> Iterator[tuple]:
    """Index entries of all records of an archive, in the order of INDEX."""
    at = 0
    while at < len(content):
        head = content.index(END, at)
        fields = dict(line.split(": ", 1) for line in content[at:head].decode(errors="replace").split(BREAK)[1:])
        block = head + len(END)
        end = block + int(fields["Content-Length"])
        start = content.index(END, block) + len(END)
        if fields["WARC-Type"] == "revisit":
            http = content[block:start].decode()
            size = int(re.search(r"(?m)^Content-Length: (\d+)", http)[1])
            payload = fields["WARC-Payload-Digest"].partition(":")[2]
        else:
            size, payload = end - start, hashlib.sha256(memoryview(content)[start:end]).hexdigest()
        known, earlier = (fields.get(f, "").strip("<>").removeprefix(ID_PREFIX) for f in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (url_key(fields.get("WARC-Target-URI", "")), fields["WARC-Date"], int(known) if known else None,
               fields["WARC-Type"], int(earlier) if earlier else None, size, payload, archive, at, end - at)
        at = end + len(END)


def order(entry: tuple) -> tuple:
    return entry[0].encode(errors="replace"), entry[1], entry[2] is not None, entry[2] or 0


def index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries per archive."""
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}[kind])
                        for name, kind in (field.split() for field in INDEX.split(", "))])
    for batch in batches:
        for archive, content in zip(batch.column("path"), batch.column("content")):
            run = sorted(scan(archive.as_py(), gzip.decompress(content.as_py())), key=order)
            yield pa.record_batch([*zip(*[(*entry, place) for place, entry in enumerate(run)])] or [[]] * len(schema), schema=schema)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The entries of sorted runs in order.

    Each inner node of the tree keeps the loser of its match, so the next entry of the winner's run
    only meets the losers on its own way up.
    """
    last, k = (True,), len(runs)
    cursors = [iter(run) for run in runs]
    heads = [(False, *head) if (head := next(c, None)) else last for c in cursors]
    losers = [0] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        winner, losers[node] = sorted((play(2 * node), play(2 * node + 1)), key=heads.__getitem__)
        return winner

    winner = play(1) if runs else None
    while winner is not None and heads[winner] != last:
        yield heads[winner][1:]
        head = next(cursors[winner], None)
        heads[winner] = (False, *head) if head else last
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into one range of the global order."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    archive = np.unique(rows["archive"].to_numpy(), return_inverse=True)[1]
    by_run = np.lexsort((rows["place"].to_numpy(), archive))
    keys = list(zip(*(rows[c].to_pylist() for c in ("key", "date", "id"))))
    runs = [[(*order(keys[i]), i) for i in run] for run in np.split(by_run, np.flatnonzero(np.diff(archive[by_run])) + 1)]
    yield from rows.take(pa.array([entry[-1] for entry in merged(runs)], pa.int64())).to_batches()


def capture_history(spark: SparkSession, archives: str, runs: str) -> DataFrame:
    """Index entries of all records in a folder of archives, ordered by URL key, date and id over all
    partitions. The runs of single archives are stored in the folder ``runs``.

    Entries have the columns of INDEX; payload_bytes and payload_digest describe the whole payload,
    also for revisits; offset and length are places in the unpacked archive. A URL of very many
    captures is spread over several partitions. An empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path", "content")
    files.mapInArrow(index_archives, INDEX).write.parquet(runs)
    entries = spark.read.schema(INDEX).parquet(runs)
    ranges = entries.count() // MERGED_ENTRIES + 1
    return entries.repartitionByRange(ranges, "key", "date", "id").mapInArrow(merge_runs, INDEX).drop("place")
