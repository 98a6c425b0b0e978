"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over character n-grams learns to
tell the languages with a 1 from those with a 0. A text gets the language whose codeword costs the
least: each bit adds the logistic loss of its classifier, weighted by how well that classifier
did on that language. When two codewords cost nearly the same, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.tables import id_remainder, read_table

# Hashed three-byte sequences of the lower-cased text.
FEATURES = 2048
# Texts that each language contributes to training, about.
TEXTS_PER_LANGUAGE = 400
# Texts of all languages together, about; with many languages each contributes fewer.
TRAINING_TEXTS = 20_000
# Below this difference in probability between the best two languages a text is ambiguous.
CLEAR_LEAD = 0.2
UNKNOWN = "und"


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed three-byte sequence in the whole text."""
    raw = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    grams = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
    slots = grams * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)
    return np.sqrt(np.bincount(slots, minlength=FEATURES) / len(slots)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to six languages get all distinct splits into two groups; more get the random code, out of
    100, whose closest rows differ most.
    """
    if n <= 6:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    rng, length = np.random.default_rng(7), int(np.ceil(12 * np.log2(n)))
    codes = [rng.choice([-1, 1], (n, length)) for _ in range(100)]
    return max(codes, key=lambda c: -(c @ c.T - length * np.eye(n)).max())


class LanguageModel:
    """Linear classifiers for the bits, the code, and each bit's weight for each language."""

    def __init__(self, languages: list[str], profiles: np.ndarray, labels: np.ndarray, steps: int = 200):
        self.languages = languages
        if not languages:
            return
        self.code = codewords(len(languages))
        bits = self.code[labels].astype(np.float32)
        self.centre = profiles.mean(0)
        x = profiles - self.centre
        self.weights = np.zeros((x.shape[1], bits.shape[1]), np.float32)
        self.bias = np.zeros(bits.shape[1], np.float32)
        share = (1 / np.bincount(labels, minlength=len(languages))[labels][:, None] / len(languages)).astype(np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(steps):  # gradient descent with momentum; languages count alike
            pull = share * bits / (1 + np.exp(np.clip(bits * (x @ self.weights + self.bias), -30, 30)))
            speed = np.float32(0.9) * speed + x.T @ pull - np.float32(1e-5) * self.weights
            self.weights += np.float32(20) * speed
            self.bias += pull.sum(0)
        right = (x @ self.weights + self.bias) * bits > 0
        hits = np.array([right[labels == k].mean(0) if (labels == k).any() else np.ones(bits.shape[1]) for k in range(len(languages))])
        self.trust = (hits + 1e-3) / (hits + 1e-3).sum(1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether another codeword is about as near."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        margins = (ngram_profile(text) - self.centre) @ self.weights + self.bias
        loss = (self.trust * np.logaddexp(0, -self.code * margins)).sum(1) * self.code.shape[1]
        odds = np.exp(loss.min() - loss)
        chances = odds / odds.sum()
        best = np.sort(chances)[::-1]
        return self.languages[int(chances.argmax())], float(best[0]), bool(len(best) > 1 and best[0] - best[1] < CLEAR_LEAD)


def fit_language_model(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or a language teach nothing.

    About ``texts_per_language`` texts of each language are chosen by a hash of the id. Only their n-gram profiles,
    8 KB each, reach the client.
    """
    usable = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1, FEATURES), np.float32), np.zeros(1, int), 0)
    texts_per_language = min(texts_per_language, TRAINING_TEXTS / len(languages))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / counts[k]))])
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: ngram_profile(text).tobytes())

    rows = chosen.select("lang", profile("text").alias("profile")).collect()
    profiles = np.stack([np.frombuffer(r["profile"], np.float32) for r in rows])
    return LanguageModel(languages, profiles, np.array([languages.index(r["lang"]) for r in rows]))


def language_of(spark: SparkSession, model: LanguageModel) -> Column:
    """The language of the column ``text``: a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0. Whole texts are read, one row at a time.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the fields of ``language_of`` as columns; columns of these names are replaced."""
    found = docs.withColumn("lang_pred", language_of(docs.sparkSession, model))
    return found.withColumns({name: F.col(f"lang_pred.{name}") for name in ("score", "ambiguous", "lang_pred")})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(4) == 2
    model = fit_language_model(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
