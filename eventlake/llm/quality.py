"""A text quality classifier made of readable rules.

Small decision trees propose conditions on simple statistics of a text ("few distinct words and
many symbols"); every path becomes one rule. A lasso logistic regression keeps the rules that
matter, and the result is compiled into one Spark expression, so scoring runs no model code.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("words", "distinct_words", "distinct_lines", "word_length", "upper", "digits", "symbols", "marked_words")


def statistics(text: Column | str) -> Column:
    """Statistics of a text as a struct of doubles; a null or empty text has zeros.

    words: logarithm of the number of words; distinct_words, distinct_lines: shares of different
    ones; word_length: characters per word; upper, digits, symbols: shares of all characters;
    marked_words: words that end in a symbol other than usual punctuation, per word.
    """
    def values(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]

        def share(pattern: str) -> Column:
            return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / F.length(text)

        found = {
            "words": F.log1p(F.size(words)),
            "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
            "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
            "word_length": F.length(text) / F.size(words),
            "upper": share(r"\p{Lu}+"),
            "digits": share(r"[0-9]+"),
            "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
            "marked_words": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-](\s|$)")) / F.size(words),
        }
        return F.struct(*[F.when(F.length(text) > 0, found[name]).otherwise(0.0).cast("double").alias(name) for name in STATISTICS])

    def split(text: Column) -> Column:
        return F.struct(text.alias("text"), F.split(text, r"\s+").alias("words"), F.split(text, r"\n+").alias("lines"))

    text = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(" \t\n\r"))
    return once(once(text, split), values)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value many times but computes it once per row."""
    return F.transform(F.array(value), use)[0]


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, "<=" or ">", threshold)."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self, stats: Column) -> Column:
        holds = F.lit(True)
        for name, sign, value in self.conditions:
            holds = holds & (stats[name] <= value if sign == "<=" else stats[name] > value)
        return holds.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        def total(values: Column) -> Column:
            return reduce(lambda sum_, rule: sum_ + rule[0].column(values) * rule[1], self.rules, F.lit(self.intercept))

        return 1 / (1 + F.exp(-once(stats, total)))


def tree_rules(description: str) -> set[Rule]:
    """One rule for every path from a root to a node in a tree model's ``toDebugString``."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth, feature, sign, value = found.groups()
            path = [(d, c) for d, c in path if d < len(depth)]
            path.append((len(depth), (STATISTICS[int(feature)], sign, float(value))))
            rules.add(Rule(tuple(sorted({c for _, c in path}))))
        elif "Tree" in line:
            path = []
    return rules


def train(samples: DataFrame, max_samples: int = 20_000, trees: int = 20, depth: int = 3, lasso: float = 0.002,
          seed: int = 7) -> RuleEnsemble:
    """Learn a rule ensemble from (stats, label), label 1 being good text.

    At most about `max_samples` labelled rows are used, drawn evenly by a hash of their
    statistics. Without labels every text scores 0.5; with labels of one kind, all get that kind.
    """
    samples = samples.where("label is not null and stats is not null")
    totals = samples.agg(F.count("*").alias("n"), F.sum("label").alias("good")).first()
    if not totals.n:
        return RuleEnsemble(0.0, ())
    if totals.good in (0, totals.n):
        return RuleEnsemble(9.0 if totals.good else -9.0, ())
    drawn = F.pmod(F.xxhash64("stats", F.lit(seed)), F.lit(1 << 20)) < F.lit((1 << 20) * max_samples / totals.n)
    vector = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    chosen = vector.transform(samples.where(drawn).select("stats", "label", "stats.*")).select(
        "stats", "features", F.col("label").cast("double")).coalesce(4).checkpoint()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.6",
                                    minInstancesPerNode=5).fit(chosen)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: r.conditions)
    if not rules:
        return RuleEnsemble(0.0, ())
    columns = [f"rule_{i}" for i in range(len(rules))]
    held = chosen.select("label", *[r.column(F.col("stats")).alias(c) for r, c in zip(rules, columns)])
    fired = VectorAssembler(inputCols=columns, outputCol="features").transform(held).select("label", "features").checkpoint()
    lasso_model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60).fit(fired)
    weights = lasso_model.coefficients.toArray().tolist()
    return RuleEnsemble(lasso_model.intercept, tuple((r, w) for r, w in zip(rules, weights) if w))
