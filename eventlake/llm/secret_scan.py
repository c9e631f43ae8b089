"""Finding secrets: known forms by pattern, unknown ones by how random their characters are.

Two first-order Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples; a long run of key characters counts as a secret
when the first model explains it better. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import once

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Runs that the models judge, and those that serve as samples of ordinary identifiers: words, short
# numbers and abbreviations, joined by separators.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# A random string of 20 characters hardly ever has fewer different ones; ruled lines and padding do.
VARIETY = 8
PART = r"(?:[A-Z]?[a-z]{2,}|[0-9]{1,4}|[A-Z]{2,})"
ORDINARY = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{{12}}){PART}(?:[+/_=-]{PART}|[A-Z][a-z]+)*+(?![A-Za-z0-9+/_=-])"
SEPARATORS = "+/_=-"
# Alphabets of generated keys: base64, letters and digits, capitals and digits.
DIGITS, CAPITALS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (CAPITALS + CAPITALS.lower() + DIGITS + "+/", CAPITALS + CAPITALS.lower() + DIGITS, CAPITALS + DIGITS)
# Pairs' worth of trust in the second character alone.
PRIOR = 16
KINDS = ("assign", "access", "hex", "random")
NO_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
# Items of a text that one array is built up from; a text's work grows with their number, not its square.
BLOCK = 256


def blocks(items: Column) -> Column:
    """An array cut into arrays of at most BLOCK items."""
    return once(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / BLOCK).cast("int")),
        lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK))))


def carried(parts: Column, step) -> Column:
    """What is known before each block: starts at 0 and goes on by step(value, block)."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("before"))
    return F.aggregate(parts, state, lambda s, part: F.struct(
        step(s["at"], part).cast("long").alias("at"), F.concat(s["before"], F.array(s["at"])).alias("before")), lambda s: s["before"])


def matches(text: Column, pattern: str, kind: str, keep) -> Column:
    """Leftmost non-overlapping matches of a pattern as (start, kind, end) in code points.

    The pieces between matches and the matches themselves have lengths that add up to every
    match's place. Matches for which `keep` is false are dropped afterwards.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1), found)

    def add(state, piece):
        start = state["at"] + F.length(piece["0"])
        end = start + F.coalesce(F.length(piece["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.coalesce(keep(piece["1"]), F.lit(False)), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans(part: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(NO_SPANS).alias("spans"))
        return F.aggregate(part, start, add, lambda state: state["spans"])

    def length(at: Column, part: Column) -> Column:
        return F.aggregate(part, at, lambda sum_, piece: sum_ + F.length(piece["0"]) + F.coalesce(F.length(piece["1"]), F.lit(0)))

    placed = once(blocks(pieces), lambda parts: F.flatten(F.zip_with(parts, carried(parts, length), spans)))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(NO_SPANS))


def known_secrets(text: Column) -> Column:
    """Assigned credentials of 6 or more characters, access key ids of 20 and hex runs of 24."""
    return F.concat(
        matches(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        matches(text, ACCESS, "access", lambda m: F.length(m) >= 20),
        # Shorter runs would be dropped anyway; asking for 24 finds the same maximal runs.
        matches(text, r"[0-9a-f]{24,}", "hex", lambda m: F.length(m) >= 24))


def generated_key(seed: Column, alphabet: str) -> Column:
    """A random string over an alphabet, as long as the seed; equal seeds give equal strings."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(seed)), lambda i: F.substring(
        F.lit(alphabet), F.pmod(F.xxhash64(seed, i), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))), "")


def labelled_samples(text: Column) -> Column:
    """Samples (text, secret) of a text: the values of known secrets, as many random strings over
    each alphabet of keys, and the text's long identifiers."""
    values = F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
                      F.regexp_extract_all(text, F.lit(r"[0-9a-f]{24,}"), F.lit(0)))
    keys = F.flatten(F.transform(F.filter(values, lambda v: v != ""), lambda v: F.array(v, *[generated_key(v, a) for a in ALPHABETS])))
    words = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))
    return F.concat(F.transform(keys, lambda v: F.struct(v.alias("text"), F.lit(True).alias("secret"))),
                    F.transform(words, lambda v: F.struct(v.alias("text"), F.lit(False).alias("secret"))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of each character after each other, from
    samples (text, secret): entry 128 * before + after. Rare pairs lean on how common the second
    character is, and without samples all ratios are 0. Separators say nothing, since paths and names
    are full of them. Only 128 x 128 totals reach the driver."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.struct(
        F.ascii(F.col("text").substr(i, F.lit(1))).alias("a"), F.ascii(F.col("text").substr(i + 1, F.lit(1))).alias("b")))
    counts = (samples.where(F.length("text") > 1).select("secret", F.explode(pairs).alias("p"))
              .where("p.a between 1 and 127 and p.b between 1 and 127")
              .where(~F.char("p.a").isin(*SEPARATORS) & ~F.char("p.b").isin(*SEPARATORS))
              .groupBy("secret", "p.a", "p.b").agg(F.count("*").alias("n"))).collect()
    both = []
    for secret in (True, False):
        pair = {(r.a, r.b): r.n for r in counts if r.secret == secret}
        before, after = Counter(), Counter()
        for (a, b), n in pair.items():
            before[a] += n
            after[b] += n
        total = sum(after.values()) + 128
        both.append([log((pair.get((a, b), 0) + PRIOR * (after[b] + 1) / total) / (before[a] + PRIOR)) for a in range(128) for b in range(128)])
    separators = set(map(ord, SEPARATORS))
    return [0.0 if {i // 128, i % 128} & separators else random - ordinary for i, (random, ordinary) in enumerate(zip(*both))]


def randomness(run: Column, weights: list[float]) -> Column:
    """Log-likelihood ratio per pair of characters of an ASCII string."""
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")
    def ratio(i: Column) -> Column:
        before, after = (F.ascii(run.substr(at, F.lit(1))) for at in (i, i + 1))
        return F.element_at(table, before * 128 + after + 1)

    total = F.aggregate(F.sequence(F.lit(1), F.length(run) - 1), F.lit(0.0), lambda sum_, i: sum_ + ratio(i))
    return total / (F.length(run) - 1)


def secrets(text: Column | str, weights: list[float], margin: float = 2.0) -> Column:
    """All secrets of a text as array<struct<start, kind, end>> in order, kind being a position
    in KINDS. Random strings are added where no known secret lies; a null or empty text has none.
    A very long text is one row, whose work grows with its length and its number of secrets."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    random = matches(text, CANDIDATE, "random", lambda m: (F.size(F.array_distinct(F.split(m, ""))) >= VARIETY) & (randomness(m, weights) > margin))

    def free(some: Column, known: Column) -> Column:
        """Those of a block of random strings that overlap no known secret."""
        first, last = F.get(some, F.lit(0))["start"], F.element_at(some, -1)["end"]
        return once(F.filter(known, lambda k: (k["start"] < last) & (first < k["end"])), lambda near: F.filter(
            some, lambda r: ~F.exists(near, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))

    found = once(F.struct(known_secrets(text).alias("known"), random.alias("random")), lambda s: F.when(
        F.size(s["random"]) > 0, F.concat(s["known"], F.flatten(F.transform(blocks(s["random"]), lambda some: free(some, s["known"]))))
    ).otherwise(s["known"]))
    return F.when(text.rlike(f"{CANDIDATE}|{ASSIGN}"), F.array_sort(found)).otherwise(F.array().cast(NO_SPANS))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column | str, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by a mask; overlapping spans become one."""
    text = F.col(text) if isinstance(text, str) else text

    def cut(of: Column, start: Column, end: Column) -> Column:
        return F.substring(of, (start + 1).cast("int"), (end - start).cast("int"))

    def reach(at: Column, part: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))

    def replaced(part: Column, base: Column) -> Column:
        """The text from the end of earlier spans to the end of these."""
        def add(window: Column):
            return lambda state, span: F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                span["start"] >= state["at"], F.concat(state["out"], cut(window, state["at"] - base, span["start"] - base), F.lit(mask))
            ).otherwise(state["out"]).alias("out"))

        start = F.struct(base.alias("at"), F.lit("").alias("out"))
        return once(cut(text, base, reach(base, part)), lambda window: F.aggregate(part, start, add(window), lambda s: s["out"]))

    whole = once(blocks(spans), lambda parts: F.concat(
        F.array_join(F.zip_with(parts, carried(parts, reach), replaced), ""),
        F.substring(text, (F.aggregate(parts, F.lit(0).cast("long"), reach) + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
