"""The listing walk against a step-by-step walk of the same link graph."""

from __future__ import annotations

import random

from crawlframe.operators.discovery import continue_chains, walk_chains


def brute_force(starts, edges, stored, capped=True):
    out = set()
    for site, ord_, url, cap in starts:
        seen = set()
        depth = 1
        while True:
            out.add((site, ord_, depth, url, url in stored))
            seen.add(url)
            if capped and depth >= cap:
                break
            if url not in stored or url not in edges:
                break
            nxt = edges[url]
            if nxt in seen:
                break
            url, depth = nxt, depth + 1
    return out


def random_graph(rng, n_nodes):
    nodes = [f"https://h{rng.randint(0, 2)}.example/p{i}" for i in range(n_nodes)]
    stored = {u for u in nodes if rng.random() < 0.85}
    edges = {}
    for u in stored:
        if rng.random() < 0.9:
            edges[u] = rng.choice(nodes)
    starts = [(s, o, rng.choice(nodes), rng.choice([1, 2, 3, 5, 8, 40])) for s in range(3) for o in range(3)]
    return starts, edges, stored


def run_walk(spark, starts, edges, stored, capped=True):
    s = spark.createDataFrame(starts, "site_id bigint, start_ord int, url string, cap int")
    e = spark.createDataFrame(list(edges.items()) or [("x", "y")], "url string, next_url string")
    if not edges:
        e = e.limit(0)
    st = spark.createDataFrame([(u,) for u in stored], "url string")
    rows = walk_chains(s, e, st, capped=capped).collect()
    return {(r.site_id, r.start_ord, r.depth, r.url, r.stored) for r in rows}


def test_walk_matches_brute_force(spark):
    rng = random.Random(7)
    for _ in range(3):
        starts, edges, stored = random_graph(rng, 30)
        assert run_walk(spark, starts, edges, stored) == brute_force(starts, edges, stored)


def test_uncapped_walk_follows_long_chain_and_stops_at_loop(spark):
    nodes = [f"https://h.example/page-{i}.html" for i in range(1, 41)]
    edges = {nodes[i]: nodes[i + 1] for i in range(39)}
    edges[nodes[39]] = nodes[0]  # the last page links back to page 1
    stored = set(nodes)
    starts = [(1, 1, nodes[0], 3), (1, 2, nodes[20], 3)]
    got = run_walk(spark, starts, edges, stored, capped=False)
    assert got == brute_force(starts, edges, stored, capped=False)
    assert max(d for s, o, d, u, st in got if o == 1) == 40


def test_unstored_page_ends_chain(spark):
    starts = [(1, 1, "https://h.example/1", 3)]
    edges = {"https://h.example/1": "https://h.example/2"}
    got = run_walk(spark, starts, edges, {"https://h.example/1"})
    assert got == {(1, 1, 1, "https://h.example/1", True), (1, 1, 2, "https://h.example/2", False)}


def test_chains_go_on_when_missing_pages_arrive(spark):
    """Pages arrive in four portions; each time the continued walk equals a new one."""
    rng = random.Random(11)
    nodes = [f"https://h.example/p{i}" for i in range(40)]
    following = {u: rng.choice(nodes) if rng.random() < 0.3 else nodes[(i + 1) % 40] for i, u in enumerate(nodes)}
    starts = [(s, o, rng.choice(nodes), rng.choice([1, 3, 8, 60])) for s in range(3) for o in range(4)]
    s = spark.createDataFrame(starts, "site_id bigint, start_ord int, url string, cap int")
    rng.shuffle(nodes)
    walk = None
    for stored in (nodes[:20], nodes[:30], nodes[:30], nodes):
        edges = {u: following[u] for u in stored}
        e = spark.createDataFrame(list(edges.items()), "url string, next_url string")
        st = spark.createDataFrame([(u,) for u in stored], "url string")
        walk = walk_chains(s, e, st) if walk is None else continue_chains(walk, s, e, st)
        rows = walk.collect()
        assert len(rows) == len({(r.site_id, r.start_ord, r.depth) for r in rows})
        assert {(r.site_id, r.start_ord, r.depth, r.url, r.stored) for r in rows} == brute_force(starts, edges, set(stored))
