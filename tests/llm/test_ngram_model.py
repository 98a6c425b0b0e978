"""The word-pair model against one counted with plain dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from crawlframe.llm import ngram_model
from crawlframe.llm.ngram_model import DISCOUNT, STEP, add_up_pairs, fit_ngram_model, score_texts


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), " "]


def plain_scores(train: list[str | None], text: str | None) -> tuple:
    """Tokens, known tokens, base score and model score, without rounded probabilities."""
    tokens = [w for t in train for w in words(t)]
    pairs = Counter(p for t in train for p in zip([" ", *words(t)], words(t)))
    c, total = Counter(tokens), len(tokens)
    free = DISCOUNT * len(c) / total if total else 1
    base = score = 0.0
    for a, b in zip([" ", *words(text)], words(text)):
        base += math.log10((c[b] + 1) / (total + len(c) + 1))
        alone = max(c[b] - DISCOUNT, 0) / max(total, 1) + free / (len(c) + 1)
        rest = DISCOUNT * sum(x == a for x, _ in pairs) / c[a] if c[a] else 1
        score += math.log10(max(pairs[a, b] - DISCOUNT, 0) / max(c[a], 1) + rest * alone)
    return len(words(text)), sum(c[w] > 0 for w in words(text)), base, score


@pytest.mark.parametrize("pairs_per_file", [40, 10**6])
def test_scores_follow_the_counts(spark, out_dir, monkeypatch, pairs_per_file):
    monkeypatch.setattr(ngram_model, "PAIRS_PER_FILE", pairs_per_file)
    monkeypatch.setattr(ngram_model, "WORDS_PER_FILE", pairs_per_file)
    monkeypatch.setattr(ngram_model, "BATCH_LETTERS", 300)
    rng = random.Random(4)
    parts = ["the", "The", "a", "é", "É", "漢字", "\n", "\x1c", "　", "it's", "x" * 50, "🙂"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choice(parts[: rng.choice([4, 60])]) for _ in range(rng.randrange(30))) for _ in range(80)] + [None, "", " \n ", "never seen"]
    rows = [(i, t, 0.5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, word string").repartition(3)
    train = texts[:60] + [None]
    model = fit_ngram_model(docs.filter("doc_id < 60 or doc_id = 80"), f"{out_dir}/model")
    found = {r.doc_id: r for r in score_texts(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n, known, base, score = plain_scores(train, text)
        assert (found[i].n_tokens, found[i].n_known) == (n, known)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score == pytest.approx(score, abs=n * STEP / 2 + 1e-9)


def test_a_model_of_nothing_still_scores(odd_docs, no_docs, out_dir):
    model = fit_ngram_model(no_docs, f"{out_dir}/none")
    rows = score_texts(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and {(r.n_known, r.base_score, r.score) for r in rows} == {(0, 0.0, 0.0)}
    assert score_texts(no_docs, fit_ngram_model(odd_docs, f"{out_dir}/odd")).count() == 0


@pytest.mark.parametrize("first", [0, 2**42])
def test_pairs_add_up_in_any_order(first):
    rng = random.Random(7)
    rows = [(first + rng.randrange(5), rng.choice([0, 3, 2**42, 2**42 + 1]), rng.randrange(1, 9)) for _ in range(200)]
    expected = Counter()
    for before, word, count in rows:
        expected[before, word] += count
    found = zip(*[column.tolist() for column in add_up_pairs(*np.array(rows).T)])
    assert [*found] == [(*pair, count) for pair, count in sorted(expected.items())]
