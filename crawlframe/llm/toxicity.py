"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned: word beginnings that many labelled toxic texts hold and hardly any clean ones. Texts that
share their longest word count once, so that a much-copied text does not
fill the lexicon. Features are rates over the whole text: lexicon density, lexicon words
close to a second person, capitals, punctuation, and obfuscated spellings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.labelled import FOLDS, training_labels
from crawlframe.llm.tables import id_remainder, read_table
from crawlframe.session import stash

STEM_LETTERS = 4
LEXICON_SIZE = 64
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú usted ustedes".split())
NEAR = 5
# Digits and signs that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W_]+(?:[@$!*.'-]+[^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_][\d@$!*.-]+[^\W\d_]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
PUNCTUATION = re.compile(r"[^\w\s]")
FEATURES = ("lexicon_density", "lexicon_words", "lexicon_variety", "near_second_person", "capitals", "exclamations", "punctuation", "disguised", "disguised_lexicon")


def stem(word: str) -> str:
    return word[:STEM_LETTERS]


def features(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text; all are 0 for a null or empty one."""
    text = text or ""
    low = text.lower()
    words = WORDS.findall(low)
    n, length = max(1, len(words)), max(1, len(text))
    hits = [i for i, word in enumerate(words) if word[:STEM_LETTERS] in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    odd = [w for w in words if not w.isalpha() and DISGUISED.search(w)]
    plain = [re.sub(r"[^\w]", "", w.translate(DISGUISES)) for w in odd]
    return (
        100 * len(hits) / n,
        float(len(hits)),
        float(len({stem(words[i]) for i in hits})),
        100 * near / n,
        len(CAPITALS.findall(text)) / length,
        100 * (text.count("!") + text.count("?")) / length,
        len(PUNCTUATION.findall(text)) / length,
        100 * len(odd) / n,
        100 * sum(stem(w) in lexicon for w in plain) / n,
    )


def learn_lexicon(docs: DataFrame, labels: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """Up to ``size`` word beginnings at least ten times as frequent among toxic texts as among clean ones."""

    @F.pandas_udf("key string, stems array<string>")
    def outline(texts: pd.Series) -> pd.DataFrame:
        words = [WORDS.findall((text or "").lower()) for text in texts]
        return pd.DataFrame({"key": [max(w, key=len, default="") for w in words], "stems": [sorted({*map(stem, w)}) for w in words]})

    outlined = docs.select("doc_id", "text").join(labels, "doc_id").select("label", outline("text").alias("outline"))
    single = outlined.groupBy("label", "outline.key").agg(F.first("outline.stems").alias("stems"))
    single = stash(single.select("label", "stems"), "toxic-outlines")
    totals = {r["label"]: r["count"] for r in single.groupBy("label").count().collect()}
    if len(totals) < 2:
        return frozenset()
    counts = single.select("label", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    telling = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") / totals[1.0] >= 10 * (F.col("clean") + 0.5) / totals[0.0]))
    rows = telling.orderBy(F.desc("toxic"), "stem").limit(size).collect()
    # A stem that is rare next to the most telling ones says more about a few texts than about toxicity.
    return frozenset(r["stem"] for r in rows if r["toxic"] >= rows[0]["toxic"] / 20)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, learned from ``labels`` (see ``training_labels``).

    Three folds train the trees and the fourth calibrates them. Without both labels in either part every score is the mean
    label. Null and empty texts are scored like any others. Repeated rows stay.
    """
    lexicon = learn_lexicon(docs, labels)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([features(text, lexicon) for text in texts], columns=FEATURES)

    measured = stash(docs.select("doc_id", measure("text").alias("f")).select("doc_id", "f.*"), "toxicity-features")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured).select("doc_id", "features")
    known = stash(rows.join(labels, "doc_id").select("label", "fold", "features"), "toxicity-training")
    calibrating = F.col("fold") == FOLDS - 1
    seen = Counter({(r["c"], r["label"]): r["count"] for r in known.groupBy(calibrating.alias("c"), "label").count().collect()})
    if len(seen) < 4:
        mean = seen[True, 1.0] + seen[False, 1.0]
        return rows.select("doc_id", F.lit(mean / max(1, sum(seen.values()))).alias("score"))

    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=3).fit(known.filter(~calibrating))
    chance = vector_to_array("probability")[1]
    tried = trees.transform(known.filter(calibrating)).select("label", chance.alias("chance"))
    steps = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(tried)
    scored = steps.transform(trees.transform(rows).select("doc_id", chance.alias("chance")))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, training_labels(read_table(spark, folder, "labels"), "toxic"))
    return scored.select("doc_id", (id_remainder(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
