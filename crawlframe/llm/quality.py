"""Text quality from a sparse ensemble of rules over text statistics.

A small forest is grown on labelled texts. Every path from a root to a node is a rule: a conjunction of bounds on
statistics. Lasso logistic regression weighs the rules and drops most. The kept ones become
one Spark column expression, so scoring needs no model object.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.labelled import FOLDS, training_labels
from crawlframe.llm.tables import id_remainder, read_table
from crawlframe.session import stash

STATISTICS = ("words", "word_length", "distinct_words", "top_word", "echoes", "capitals", "digits", "symbols", "exclamations", "marks_per_word", "line_length", "repeated_lines", "bars")
CAPITALS = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
DIGITS = re.compile(r"\d")
SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")
MARKS = re.compile(r"[^\w\s]")

# A rule: bounds on statistics, as (statistic, is an upper bound, value).
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; all are 0 for a null or empty one."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, length = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    return (
        float(len(words)),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(CAPITALS.findall(text)) / length,
        len(DIGITS.findall(text)) / length,
        len(SYMBOLS.findall(text)) / length,
        text.count("!") / n,
        len(MARKS.findall(text)) / n,
        len(text) / len(lines),
        1 - len(set(lines)) / len(lines),
        text.count("|") / n,
    )


def tree_rules(tree) -> list[Rule]:
    """The paths from the root of a fitted tree to each of its other nodes."""
    found: list[Rule] = []

    def walk(node, path: Rule) -> None:
        if path:
            found.append(path)
        if node.getClass().getSimpleName() == "InternalNode":
            name, value = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, True, value)))
            walk(node.rightChild(), (*path, (name, False, value)))

    walk(tree._java_obj.rootNode(), ())
    return found


def rule_column(rule: Rule) -> Column:
    """1.0 where all bounds of the rule hold, else 0.0."""
    return reduce(and_, [F.col(name) <= value if upper else F.col(name) > value for name, upper, value in rule]).cast("double")


def fit_rules(known: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> Column:
    """The score (0 to 1) as an expression over ``STATISTICS``, learned from ``known`` (statistics and label).

    With a single label among the rows, or none, the score is the mean label (0 without rows).
    """
    seen = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(seen) < 2:
        return F.lit(float(next(iter(seen), 0.0)))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree)})
    if not rules:
        return F.lit(seen[1.0] / sum(seen.values()))
    held = known.select("label", *[rule_column(rule).alias(f"rule{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    kept = [rule_column(rule) * float(w) for rule, w in zip(rules, lasso.coefficients) if w]
    return 1 / (1 + F.exp(-reduce(add, kept, F.lit(float(lasso.intercept)))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document, learned from ``labels`` (see ``training_labels``).

    Texts are read whole and once. Null and empty texts are scored from their zero statistics. Repeated
    rows stay.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([statistics(text) for text in texts], columns=STATISTICS)

    measured = stash(docs.select("doc_id", measure("text").alias("s")).select("doc_id", "s.*"), "quality-statistics")
    known = stash(measured.join(labels, "doc_id").select("label", *STATISTICS), "quality-training")
    return measured.select("doc_id", fit_rules(known).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, training_labels(read_table(spark, folder, "labels"), "quality"))
    return scored.select("doc_id", (id_remainder(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
