"""Merkle fingerprints: equality, likeness, edits located, and successors across ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlframe.llm.merkle import add_fingerprints, edited_paragraphs, leaf_set, likeness, merkle_tree, with_next_document


def test_equal_texts_only_share_a_fingerprint(odd_docs, no_docs):
    rows = add_fingerprints(odd_docs, "text", "print").collect()
    assert len({r.print for r in rows}) == len({r.text or "" for r in rows})
    assert add_fingerprints(no_docs, "text", "print").count() == 0


def test_texts_whose_leaf_hashes_begin_alike_differ(spark):
    # Made up for the test: the SHA-256 hashes of the two orders share their first eight digits.
    orders = ["Order 32344 shipped", "Order 67865 shipped"]
    docs = spark.createDataFrame([(before + order,) for before in ("", "Dear customer.\n") for order in orders], "text string")
    assert len({r.print for r in add_fingerprints(docs, "text", "print").collect()}) == 4


def test_edits_are_located(spark):
    before = "one two three.\nfour five six.\n\nseven eight nine.\nten eleven twelve."
    after = before.replace("eight", "8")
    docs = spark.createDataFrame([(before, after)], "a string, b string")
    row = docs.select(edited_paragraphs(merkle_tree(F.col("a")), merkle_tree(F.col("b"))).alias("places")).first()
    assert [tuple(p) for p in row.places] == [(1, 0)]
    both = add_fingerprints(add_fingerprints(docs, "a", "pa"), "b", "pb")
    assert 0 < both.select(likeness(leaf_set(F.col("pa")), leaf_set(F.col("pb")))).first()[0] < 1


def test_every_document_meets_the_next_one(spark):
    docs = spark.range(1, 500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows = with_next_document(docs, ["text"]).collect()
    assert {r.doc_id: int(r.next_text) for r in rows} == {i: i - 1 if i > 1 else 499 for i in range(1, 500)}
