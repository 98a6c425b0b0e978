"""Near-duplicate documents and lines, and the graph and edit steps below them, against brute force."""

from __future__ import annotations

import random

import numpy as np

from crawlframe.llm.components import connected_components
from crawlframe.llm.edits import own_keys, probe_keys, within, word_keys, word_marks, words_within
from crawlframe.llm.lines import remove_repeated_lines
from crawlframe.llm.simhash import fingerprint, group_near_duplicates, keep_one_of_each, shard_links


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = components(pairs, {n for pair in pairs for n in pair})
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = list({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for b in base for _ in range(12)} | {0})
    prints = [p % 2**64 for p in prints]
    near = [(i, j) for i, p in enumerate(prints) for j in range(i) if (p ^ prints[j]).bit_count() <= 4]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = group_near_duplicates(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")).collect()
    expected = components(near, range(len(prints)))
    assert {r.fingerprint: r.component_id for r in found} == {signed[i]: c for i, c in expected.items()}


def test_vantage_tree_loses_no_link_in_a_dense_shard():
    rng = np.random.default_rng(1)
    points = np.unique([int(np.bitwise_or.reduce(1 << rng.integers(0, 40, 4))) for _ in range(900)])
    a, b = shard_links(points, 2)
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    expected = components([(int(points[i]), int(points[j])) for i, j in near], points.tolist())
    assert components(list(zip(a.tolist(), b.tolist())), points.tolist()) == expected


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    # Texts without words are one group, and so are the repeated rows and the two long copies.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 7]
    assert keep_one_of_each(no_docs).count() == 0
    assert fingerprint(None) == fingerprint(" \n") == 0


def distance(a: str | list[str], b: str | list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_check_and_index_keys_against_the_full_table():
    rng = random.Random(2)
    for _ in range(4000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        cut, new = rng.randrange(len(a) + 1), "".join(rng.choice("abc") for _ in range(rng.randrange(3)))
        b = a[:cut] + new + a[cut + rng.randrange(3) :]
        for most in (1, 2, 3):
            near = distance(a, b) <= most
            assert within(a, b, most) == near
            long, short = sorted((a, b), key=len, reverse=True)
            assert not near or {*own_keys(short, most)} & {*probe_keys(long, most)}


def test_word_edit_check_and_index_keys_against_the_full_table():
    rng = random.Random(5)
    for _ in range(1500):
        a = [rng.choice(["ab", "c", "漢", str(rng.randrange(999))]) for _ in range(rng.randrange(10, 75))]
        b = list(a)
        for _ in range(rng.randrange(len(a) // 10 + 2)):
            at = rng.randrange(len(b))
            b[at : at + rng.randrange(3)] = ["new"] * rng.randrange(2)
        near = distance(a, b) <= max(len(a), len(b)) // 10
        assert words_within(" ".join(a), " ".join(b)) == near
        _, marks = word_marks([" ".join(a), "", " ".join(b)])
        assert np.bitwise_count((marks[0] ^ marks[2]).view(np.uint64)).sum() <= 2 * distance(a, b) and not marks[1].any()
        line, key, *_ = word_keys(" ".join(a) + "\n" + " ".join(b))
        assert not near or {*key[line == 0]} & {*key[line == 1]}


def test_few_word_keys_and_rare_runs_first():
    words = [f"word{i}" for i in range(90)]
    _, keys, *_ = word_keys(" ".join(words))
    assert len(keys) == 21  # ten edits in a partner of 100 words break two runs each
    # Runs known as common give way to others.
    ranked = word_keys(" ".join(words), (np.sort(keys), np.full(len(keys), 5)))[1]
    assert len(ranked) == 21 and not {*ranked} & {*keys}


def test_edits_allowed_grow_with_the_line(spark):
    words = [f"word{i * i}" for i in range(40)]

    def copy(other: str, places: list[int]) -> str:
        return " ".join(other if i in places else word for i, word in enumerate(words))

    ten = "this line of ten words has only one that differs"
    # Made up for the test: of forty words four may differ, but not five; of ten words one.
    texts = [copy("", []), copy("four", [3, 11, 20, 33]), copy("five", [1, 8, 17, 26, 38]), ten, ten.replace("differs", "changed"), ten.replace("only one", "some words")]
    cleaned = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in cleaned.collect() if r.text} == {0, 2, 3, 5}


def test_short_lines_go_if_they_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "Read more\n\n今天天气很好。\nPage 1"), (2, "今天天气很好。\n\nPage 2\n Read more")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: docs.first().text, 2: "\nPage 2"}


def test_later_lines_go_and_rows_stay(odd_docs, no_docs):
    cleaned = remove_repeated_lines(odd_docs)
    assert cleaned.columns == odd_docs.columns
    rows = cleaned.collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(rows) == odd_docs.count()
    assert texts[2] == "Something else is written on this line here."
    assert texts[1].count("\n") == 1 and texts[3] is None and texts[4] == "" and texts[8] == ""
    assert sum(bool(r.text) for r in rows if r.doc_id == 6) == 2
    assert remove_repeated_lines(no_docs).count() == 0
