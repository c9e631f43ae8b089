"""Operators on documents against brute force, on small rows made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm import jaccard_join, mixing, quality, repeated_text, secret_scan

WORDS = [f"{a}{b}" for a in ("ba", "de", "fi", "go", "lu", "mé") for b in ("ran", "sto", "tik", "vel", "wen")]


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], "doc_id long, text string, source string, size int, key string")


def test_removed_passages_match_brute_force(spark):
    draw = random.Random(2)
    passage, line = prose(draw, 60), "=" * 450
    texts = [None, "", passage, passage, "short", "short", prose(draw, 200) + passage + prose(draw, 30),
             passage[40:] + " end", line, "é" * 300, prose(draw, 80) + passage[:260] + "|" + passage[30:300]]
    got = {r.doc_id: r for r in repeated_text.without_repeats(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    for i, t in enumerate(raw):
        gone = {at for s in range(len(t) - 199) if seen[t[s:s + 200]] > 1 for at in range(s, s + 200)}
        assert got[i].n_removed == len(gone)
        assert got[i].n_spans == sum(at - 1 not in gone for at in gone)
        assert bytes(got[i].kept) == bytes(b for at, b in enumerate(t) if at not in gone)


def test_shared_passages_and_copies_do_not_meet_in_one_task(spark, monkeypatch):
    draw = random.Random(9)
    passage, copied = prose(draw, 90), prose(draw, 120)
    texts = [prose(draw, draw.randrange(60)) + passage[draw.randrange(50):] + prose(draw, draw.randrange(60)) for _ in range(150)]
    texts += [copied] * 60 + ["short"] * 60 + [prose(draw, 50) + copied[100:700], passage[:250]]
    texts += [prose(draw, 9) + "=" * draw.randrange(190, 700) + "é" for _ in range(30)]
    scan = repeated_text.repeats

    def bounded(batches, merged=False):
        seen = Counter()

        def counted():
            for batch in batches:
                seen.update(batch.column("gram").to_pylist())
                assert max(seen.values()) < 50
                yield batch
        yield from scan(counted(), merged)

    monkeypatch.setattr(repeated_text, "repeats", bounded)
    monkeypatch.setattr(repeated_text, "COMMON", 20, raising=False)
    monkeypatch.setattr(repeated_text, "SAMPLE", 2, raising=False)
    got = {r.doc_id: r for r in repeated_text.without_repeats(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    raw = [t.encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    for i, t in enumerate(raw):
        gone = {at for s in range(len(t) - 199) if seen[t[s:s + 200]] > 1 for at in range(s, s + 200)}
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(at - 1 not in gone for at in gone))
        assert bytes(got[i].kept) == bytes(b for at, b in enumerate(t) if at not in gone)


def test_texts_are_shuffled_once_to_remove_repeats(spark):
    shared = " ".join(map(str, range(100)))
    rows = spark.range(4).select(F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit(" begins " + shared)).alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_text.without_repeats(rows)
        assert {(r.doc_id, bytes(r.kept)) for r in found.collect()} == {(i, str(i).encode()) for i in range(4)}
        assert re.search(r"ReusedExchange \[[^]]*text", found._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeat_groups_hold_all_occurrences(spark):
    draw = random.Random(3)
    passage = prose(draw, 50)
    texts = [(k, prose(draw, 40) + "|" + passage + "|" + prose(draw, 40)) for k in range(4)]
    found = repeated_text.repeated_passages(spark.createDataFrame(texts, "key long, text string")).collect()
    groups = {}
    for r in found:
        raw = dict(texts)[r.key].encode()
        groups.setdefault((r.gram, r.repeat), set()).add((r.key, raw[r.start:r.end]))
    assert any({k for k, _ in g} == {0, 1, 2, 3} for g in groups.values())


@pytest.mark.parametrize("sets", [[], [None, ""], None])
def test_similar_documents_match_brute_force(spark, sets):
    draw = random.Random(4)
    if sets is None:
        base, sets = [prose(draw, 90) for _ in range(6)], [None, "", "two words", "Two, words!", "!!!"]
        for text in base:
            words = text.split()
            sets += [text, text.upper()] + [" ".join(w if draw.random() > rate else "new" for w in words) for rate in (0.01, 0.02, 0.04, 0.3)]
    rows = [(i, t, "a") for i, t in enumerate(sets)] + [(None, t, "a") for t in sets[5:6]]
    got = jaccard_join.similar_documents(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    grams = []
    for t in sets:
        words = re.findall(r"[^\W_]+", (t or "").lower())
        grams.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = {(a, b) for a in range(len(sets)) for b in range(len(sets))
            if a != b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
    reach = list(range(len(sets)))
    for _ in sets:
        for a, b in near:
            reach[a] = reach[b] = min(reach[a], reach[b])
    for r in got:
        if r.doc_id is None:
            assert (r.class_id, r.n_links) == (None, 0)
        else:
            assert (r.class_id, r.n_links) == (reach[r.doc_id], sum(a == r.doc_id for a, _ in near))


def test_words_of_any_script():
    def grams(text):
        return set(jaccard_join.grams(text).tolist())

    assert grams("one two—three\u00a0four “five” six") == grams("One, two three. Four five six")
    assert grams("one two three four fi\u0301ve") != grams("one two three four fi ve")
    sentence, other = "今天天气很好我们去公园散步吧", "今天天气很好我们去公园跑步吧"
    assert len(grams(sentence)) == 10 and len(grams(sentence) & grams(other)) == 7
    assert grams("。— “”") == set()


def test_pruning_keeps_pairs_at_the_threshold():
    assert 0 < jaccard_join.least_matches(20, 0.8) < 16 < 0.8 * 100 < 100
    assert jaccard_join.least_matches(100, 0.8) < 80


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, draw.choice([3, 7, 20, 41])), draw.choice(["a", "b", "c", "d", None])) for i in range(600)]
    rows += [(700, None, "a"), (701, "", "empty")] + [(800 + i, "same five words every time", "tiny") for i in range(3)]
    mixed = mixing.mix(documents(spark, rows), into="key")
    assert mixed.columns == ["doc_id", "text", "source", "size", "key"]
    got = mixed.select("doc_id", "source", "key.*").collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while True:  # cap sources that are asked for too much, and share the rest again
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: share[s] for s in free - over} | {s: 3 * sizes[s] for s in over}
        free, left = free - over, left - sum(3 * sizes[s] for s in over)
        if not over:
            break
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
        assert r.taken == r.copies * r.size and r.copies <= 3
        taken[r.source] += r.taken
    for source in order:
        assert abs(taken[source] - target[source]) <= 3
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(documents(spark, rows), into="key").select("doc_id", "source", "key.*").collect()))


def test_knapsack_reaches_any_sum_that_exists():
    assert mixing.fit(11, {4: 2, 3: 5}) == {4: 2, 3: 1}
    assert sum(s * n for s, n in mixing.fit(100_003, {7: 20_000, 500: 100, 3: 1}).items()) == 100_003


# Credentials below are made up for the test.
SECRET_TEXTS = [None, "", "token=abc", 'API_KEY: "abcdef123" x', "é😀 passwd = hunter2hunter2", "AKIA" + "ABCDEFGH12345678",
                "AKIASHORT", "deadbeef" * 4, "token=token=abcdef", "id Kx9Qz7Vw3Lp8Rt2Ym5Nb4Jh end", "an baranfivelgowenlutikdesto here",
                "secret=aaaaaaaa secret=bbbbbbbb"]


def known_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_patterns_and_add_random_strings(spark):
    draw = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    samples = [("".join(draw.choices(letters, k=30)), True) for _ in range(300)] + [(prose(draw, 4).replace(" ", ""), False) for _ in range(300)]
    weights = secret_scan.train(spark.createDataFrame([*samples, (None, True), ("", False)], "text string, secret boolean"))
    rows = documents(spark, [(i, t, "a") for i, t in enumerate(SECRET_TEXTS)]).select(
        "doc_id", "text", secret_scan.secrets("text", weights).alias("all"))
    got = rows.withColumn("masked", secret_scan.masked("text", F.col("all"))).collect()
    for r in got:
        spans = [(s.start, s.kind, s.end) for s in r["all"]]
        assert [s for s in spans if s[1] < 3] == known_spans(SECRET_TEXTS[r.doc_id] or "")
        assert [s for s in spans if s[1] == 3] == ([(3, 3, 26)] if r.doc_id == 9 else [])
    masked = {r.doc_id: r.masked for r in got}
    assert masked[0] is None and masked[4] == "é😀 [secret]" and masked[11] == "[secret] [secret]" and masked[10] == SECRET_TEXTS[10]


def test_a_text_of_very_many_secrets(spark):
    """Keys here are made up for the test."""
    draw = random.Random(9)
    text = "é" + " ".join(f"token=k{i:06}" if i % 2 else "".join(draw.choices("GHJKLMNPQRSTUVWXYZghjkmnpqrst+/", k=24)) for i in range(20_000))
    weights = secret_scan.train(spark.createDataFrame(
        [("GHJKLMNPQRSTUVWXYZghjkmnpqrst+/" * 20, True), ("abababababab" * 20, False)], "text string, secret boolean"))
    rows = spark.createDataFrame([(text,)], "text string").select("text", secret_scan.secrets("text", [abs(w) + 1 for w in weights], margin=0.5).alias("s"))
    got = rows.select("s", secret_scan.masked("text", F.col("s")).alias("masked")).first()
    assert [(s.start, s.end) for s in got.s] == [m.span() for m in re.finditer(r"[^ é]+", text)]
    assert got.masked == "é" + " ".join(["[secret]"] * 20_000)


def test_keys_of_every_alphabet_are_random_and_identifiers_are_not(spark):
    """The assigned values that the models learn from are made up for the test; the last key is the public example of a cloud's manual."""
    draw = random.Random(10)
    names = ["-".join(draw.choices(WORDS[:25], k=3)) for _ in range(200)] + ["/".join(draw.choices(WORDS[:25], k=4)) + f"/{y}" for y in range(1990, 2024)]
    rows = [(i, f"token={draw.getrandbits(128):032x} {name}", "a") for i, name in enumerate(names)]
    weights = secret_scan.train(documents(spark, rows).select(F.explode(secret_scan.labelled_samples(F.col("text"))).alias("s")).select("s.*"))
    keys = ["Zk3+9fQx/Lr7TbW0uYpE2aHs", "Q7X2M9K4T1Z8P3W6V5N0", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    plain = ["baran-desto-fitik-govel", "baran/desto/fitik/govel/2021", "BaranDestoFitikGovelLuwen", "z" * 30]
    texts = documents(spark, [(i, t, "a") for i, t in enumerate(keys + plain)])
    found = {r.doc_id for r in texts.where(F.size(secret_scan.secrets("text", weights)) > 0).collect()}
    assert found == {0, 1, 2}


def test_untrained_models_add_nothing(spark):
    weights = secret_scan.train(spark.createDataFrame([], "text string, secret boolean"))
    assert set(weights) == {0.0}


def test_quality_rules_on_held_out_texts(spark):
    draw = random.Random(8)
    good = [prose(draw, 80) + "." for _ in range(150)]
    bad = [" ".join(w + draw.choice(["###", "$$$"]) for w in prose(draw, 60).split()) if i % 2 else (draw.choice(WORDS) + " ") * 50 for i in range(150)]
    rows = documents(spark, [(i, t, "a") for i, t in enumerate(good + bad)]).select(
        "doc_id", quality.statistics("text").alias("stats"), (F.col("doc_id") < 150).cast("int").alias("label")).checkpoint()
    rules = quality.train(rows.where("doc_id % 5 != 0"))
    assert rules.rules
    scored = rows.where("doc_id % 5 = 0").select("label", rules.score(F.col("stats")).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored)
    odd = documents(spark, [(1, None, "a"), (2, "", "a"), (3, " \n", "a")]).select(rules.score(quality.statistics("text")).alias("s")).collect()
    assert len({r.s for r in odd}) == 1 and 0 <= odd[0].s <= 1


def test_quality_without_usable_labels(spark):
    none = spark.createDataFrame([(1, None)], "doc_id long, text string").select(quality.statistics("text").alias("stats"), F.lit(1).alias("label"))
    assert quality.train(none.where("false")) == quality.RuleEnsemble(0.0, ())
    assert quality.train(none).intercept > 0


def test_listed_spans(spark):
    spans = spark.range(1).select(secret_scan.listed(secret_scan.known_secrets(F.lit("token=abcdef"))).alias("s")).first().s
    assert spans == "assign:0:12" and hashlib.sha256(spans.encode()).hexdigest()
