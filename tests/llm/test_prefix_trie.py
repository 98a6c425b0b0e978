"""The conversation trie against one built from the written-out conversations."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

from crawlframe.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, x string"


def plain_trie(rows: list[tuple]) -> set[tuple]:
    """Every prefix of every conversation, written out in full."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {}
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:h] + ts[h:])
    members = defaultdict(list)
    for c, ts in rebuilt.items():
        for d in range(len(ts) + 1):
            members[ts[:d]].append(c)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        found.add(
            (
                min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return found


def test_trie_equals_one_of_whole_texts(spark):
    # Made up for the test: few different turns, so that many prefixes are shared; nulls, repeated turns and repeated rows.
    rng = random.Random(3)
    rows = []
    for conv_id in [*range(0, 90), 105, 119, 4096, 4100, 9_000_000_000]:
        for turn in range(rng.choice([1, 1, 2, 3, 5, 8])):
            text = rng.choice(["hi there", "ok", "", None, "a b\tc\n d", "漢字 é"])
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", None]), text, 7, "extra"))
    rows += rows[:5]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
