"""Judging URLs by rules, and by the words in their host and path where no rule fits.

Hosts run words together. A unigram model of the pages' own words splits them along the most
likely sequence (Viterbi); a multinomial naive Bayes model, trained on the URLs that rules decide,
scores the words of host and path of the others.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import ensure_checkpoint_dir

# Most common tokens of the URLs, whose weights every task holds; those of the others are joined.
COMMON_TOKENS = 50_000
LONGEST_WORD = 24


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "".join(map(chr, range(65, 91)))
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers a host or a parent domain of it, and a prefix
    of the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def split_word(name: str, costs: dict[str, float], highest: float | None = None) -> list[str]:
    """The most likely words that make up a name; letters that fit no word stand alone and cost
    more than the highest cost of a word."""
    unknown = (max(costs.values(), default=1.0) if highest is None else highest) + 5
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], unknown if end == start + 1 else math.inf), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_costs(text: DataFrame, hosts: DataFrame) -> tuple[dict[str, float], float]:
    """Negative log-likelihood, in a one-column table of texts, of every word that stands anywhere in
    a one-column table of hosts; and the highest of all words."""
    word = F.explode(F.regexp_extract_all(F.lower(F.col(text.columns[0])), F.lit("[a-z]+"), F.lit(0))).alias("word")
    counts = text.select(word).where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    names = hosts.distinct().select(F.explode(F.regexp_extract_all(F.col(hosts.columns[0]), F.lit("[a-z]+"), F.lit(0))).alias("name")).distinct()
    tails = names.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.substring("name", i, F.lit(LONGEST_WORD)))).alias("tail")).distinct()
    parts = tails.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("tail")), lambda n: F.substring("tail", F.lit(1), n))).alias("word")).distinct()
    every = counts.agg(F.sum("n").alias("total"), F.min("n").alias("least")).first()
    found = counts.join(parts, "word", "left_semi").toArrow()
    # A word also costs its separator, so that few long words beat many short ones.
    return ({w: math.log(every.total / n) + 1 for w, n in zip(found["word"].to_pylist(), found["n"].to_pylist())},
            math.log(every.total / every.least) + 1 if every.total else 1.0)


def url_tokens(host: Column, path: Column, costs: dict[str, float], highest: float) -> Column:
    """Words of the host and of the path, marked by where they stand; numbers become one token."""
    @F.arrow_udf("array<string>")
    def tokens(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        split = {name: [f"host:{w}" for part in re.findall(r"[a-z]+", name) for w in split_word(part, costs, highest)]
                 for name in set(hosts.to_pylist())}
        return pa.array([split[h] + [f"path:{'0' if t.isdigit() else t}" for t in re.findall(r"\w+", p.lower())]
                         for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.list_(pa.string()))

    return tokens(host, path)


def bayes_weights(urls: DataFrame) -> tuple[float, dict[str, float], DataFrame | None]:
    """Prior and per-token log ratios (block over allow) from urls (tokens, blocked), where blocked
    is null if unknown: those of the most common tokens, and a table (token, weight) of the others
    if there are any."""
    sides = [F.count_if("blocked").alias("block"), F.count_if(~F.col("blocked")).alias("allow")]
    counts = urls.select("blocked", F.explode("tokens").alias("token")).groupBy("token").agg(*sides, F.count("*").alias("n")).checkpoint()
    known = counts.where("block + allow > 0")
    total = known.agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"), F.count("*").alias("tokens")).first()
    block, allow = ((total[k] or 0) + total.tokens for k in ("block", "allow"))
    common = counts.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).collect()
    weights = {r.token: math.log((r.block + 1) / block) - math.log((r.allow + 1) / allow) if r.block + r.allow else 0.0 for r in common}
    all_ = urls.agg(*sides).first()
    others = None
    if len(common) == COMMON_TOKENS:
        others = known.select("token", (F.log((F.col("block") + 1) / block) - F.log((F.col("allow") + 1) / allow)).alias("weight"))
    return math.log((all_.block + 1) / (all_.allow + 1)), weights, others


def with_others(scored: DataFrame, others: DataFrame) -> DataFrame:
    """Add the weights of each row's other tokens to its score."""
    row = F.monotonically_increasing_id()
    # Rows without other tokens get one that no URL has, each its own, so that they are spread.
    none = F.array(F.concat(F.lit(" "), F.col("row").cast("string")))
    tokens = scored.withColumn("row", row).withColumn("token", F.explode(F.when(F.size("others") > 0, F.col("others")).otherwise(none))).drop("others")
    kept = [c for c in tokens.columns if c != "token"]
    added = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda a, b: a + b)
    return tokens.join(others, "token", "left").groupBy(*kept).agg(added.alias("added")).withColumn("score", F.col("score") + F.col("added"))


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", text: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; rules map ``host/path`` to "allow" or
    "block". Where none fits, the models decide; a URL without known words follows the more
    frequent verdict, and all are allowed if no rule fits anywhere."""
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(url)
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    costs, highest = word_costs(pages.select(text), parts.select("host"))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    judged = parts.withColumn("decided", decided).withColumn("tokens", url_tokens(F.col("host"), F.col("path"), costs, highest))
    prior, weights, others = bayes_weights(judged.select("tokens", (F.col("decided") == "block").alias("blocked")))

    @F.arrow_udf("struct<score:double,others:array<string>>")
    def score(tokens: pa.Array, decided: pa.Array) -> pa.Array:
        return pa.array([{"score": prior + sum(weights.get(t, 0.0) for t in row), "others": [t for t in row if t not in weights] if free else []}
                         for row, free in zip(tokens.to_pylist(), decided.is_null().to_pylist())],
                        pa.struct([("score", pa.float64()), ("others", pa.list_(pa.string()))]))

    scored = judged.withColumn("s", score("tokens", "decided")).select("page_id", "host", "path", "rule", "decided", "s.*")
    if others is not None:
        scored = with_others(scored, others)
    verdict = F.coalesce("decided", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
