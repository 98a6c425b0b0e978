"""Held-out accuracy of the classifiers, and their answers for odd rows."""

from __future__ import annotations

import pytest
from crawlframe.llm.labelled import training_labels
from crawlframe.llm.language import document_languages, fit_language_model, identify_languages
from crawlframe.llm.quality import document_quality, score_quality
from crawlframe.llm.toxicity import document_toxicity, score_toxicity


def test_held_out_languages(spark, sf_mid):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").filter("lang is not null").collect()}
    held = [r for r in document_languages(spark, sf_mid).collect() if r.held_out and r.doc_id in known]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) > 0.97 * len(held) > 100


@pytest.mark.parametrize(("job", "label"), [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_held_out_labels(spark, sf_mid, job, label):
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    held = [r for r in job(spark, sf_mid).collect() if r.held_out and r.doc_id in known]
    assert sum(r.predicted == known[r.doc_id] for r in held) >= 0.93 * len(held) > 40


def test_languages_of_odd_rows(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {r.lang_pred for r in rows if r.doc_id in (3, 4, 5)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_languages(odd_docs, fit_language_model(no_docs)).collect()} == {"und"}
    assert identify_languages(no_docs, model).count() == 0


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scores_without_both_labels(spark, odd_docs, no_docs, score):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, flag int")
    rows = score(odd_docs, training_labels(labels, "flag")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(no_docs, training_labels(labels.limit(0), "flag")).count() == 0
