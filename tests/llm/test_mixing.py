"""Targets by hand, and a mix that meets them."""

from __future__ import annotations

from collections import Counter

import pytest

from crawlframe.llm.mixing import mix_sources, repeat_to_mix, source_targets


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 10), (None, 290)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # b stops at 30; the other 970 words go to a and the null source by 1 to 3.
    assert targets == pytest.approx({"a": 242.5, "b": 30.0, None: 727.5})


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), "big" if i % 3 else "small") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs).collect()
    assert sorted(mix) == sorted(mix_sources(docs).collect())
    taken = Counter()
    for row in mix:
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 3
    for row in mix:
        assert taken[row.source] == pytest.approx(row.target, abs=3)
    assert repeat_to_mix(docs).count() == sum(row.copies for row in mix)


def test_odd_rows(odd_docs, no_docs):
    mix = mix_sources(odd_docs).collect()
    assert len(mix) == odd_docs.count()
    assert len({r.copies for r in mix if r.doc_id == 6}) == 1
    assert repeat_to_mix(odd_docs).columns == odd_docs.columns
    assert mix_sources(no_docs).count() == 0
