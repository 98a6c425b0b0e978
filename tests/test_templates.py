"""Fields by path: random pages against a plain search of their tree, and shops with templates of their own."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from crawlframe.functions.html import Template, read_fields
from crawlframe.operators.pages import stored_pages
from crawlframe.operators.templates import read_template_fields
from crawlframe.plans import crawl
from crawlframe.session import WORK_DIR_CONF
from crawlframe.sources.tables import tables

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


class Node:
    """An element of a page made up for the test."""

    def __init__(self, rng: random.Random, parent: Node | None, depth: int):
        self.parent, self.tag = parent, rng.choice(["div", "p", "b"])
        self.classes, self.id = rng.sample(["x", "y", "z"], rng.randrange(3)), rng.choice(["", "", "i"])
        self.parts = [Node(rng, self, depth + 1) if depth < 4 and rng.random() < 0.6 else rng.choice(["one", " two ", " "]) for _ in range(rng.randrange(4))]

    def html(self) -> str:
        inner = "<!-- - -->".join(p if isinstance(p, str) else p.html() for p in self.parts)
        return f"<{self.tag} class='{' '.join(self.classes)}'" + f" id={self.id}" * bool(self.id) + f">{inner}</{self.tag}>"

    def all(self) -> list[Node]:
        return [self, *[n for p in self.parts if isinstance(p, Node) for n in p.all()]]

    def text(self) -> str:
        return "".join(p.strip() if isinstance(p, str) else p.text() for p in self.parts)

    def fits(self, step: str) -> bool:
        return all(
            (m[0] in ".#" or self.tag == m) and (m[0] != "." or m[1:] in self.classes) and (m[0] != "#" or m[1:] == self.id)
            for m in re.findall(r"[.#]?\w+", step)
        )


def matches(node: Node, steps: list[str]) -> bool:
    """Whether a path leads to an element, tried in every way."""
    *before, step = steps
    if not node.fits(step):
        return False
    if not before:
        return True
    if before[-1] == "~":
        around = node.parent.parts if node.parent else []
        return any(isinstance(o, Node) and matches(o, before[:-1]) for o in around[: around.index(node)] if o is not node) if around else False
    up = node.parent
    while up:
        if matches(up, before):
            return True
        up = up.parent
    return False


def test_paths_find_what_a_search_of_the_tree_finds():
    rng = random.Random(2)
    found_any = 0
    for _ in range(1500):
        root = Node(rng, None, 0)
        steps = [rng.choice(["div", "p", "b", ".x", "p.x.y", "#i", "div.z#i", "b.y"]) for _ in range(rng.randrange(1, 4))]
        path = " ".join(steps[0:1] + [word for s in steps[1:] for word in rng.choice([["~", s], [s]])])
        hits = [n for n in root.all() if matches(n, path.split())]
        found = read_fields(root.html(), Template([("f", path, "text"), ("c", path, "classes")]))
        assert found == ({"f": hits[0].text(), "c": hits[0].classes} if hits else {}), (path, root.html())
        found_any += bool(hits)
    assert found_any > 300


@pytest.mark.parametrize("path", ["", "~ p", "p ~", "p..x"])
def test_a_path_that_cannot_be_read_is_refused(path):
    with pytest.raises(ValueError, match="cannot read the path"):
        Template([("f", path, "text")])


def test_each_page_is_read_by_its_own_template(spark):
    # Made-up pages of two shops.
    pages = spark.createDataFrame([("a", 1, "<h1>A</h1><b>no</b>"), ("b", 2, "<h1>no</h1><b>B</b><a href='?x=1&amp;y'></a><a>"), ("c", 3, "<b>C")], "shop string, n int, html string")
    specs = spark.createDataFrame([("a", "name", "h1", "text"), ("b", "name", "b", "text"), ("b", "links", "a", "href")], "shop string, field string, path string, take string")
    found = {(r.n, *v) for r in read_template_fields(pages, specs, "shop").collect() for v in r["values"]}
    assert found == {(1, "name", 1, "A"), (2, "name", 1, "B"), (2, "links", 1, "?x=1&y")}


@pytest.fixture()
def shop(spark, out_dir) -> str:
    """A shop, made up for the test, whose pages follow none of the usual template."""
    at = "https://own.example"
    page = "<main><h2 class=name>{}</h2><span id=cost>£{}</span><em>In stock</em><i class='stars Two'></i></main>"
    tables = {
        "sites": ("site_id long, host string, profile string, max_pages int, min_gap_s double, retry_on string, user_agent string", [(1, "own.example", "a", None, None, None, "bot")]),
        "start_pages": ("site_id long, start_ord int, url string", [(1, 1, f"{at}/list")]),
        "page_store": ("url string, html string, fetched_at timestamp", [(f"{at}/list", "<td><a href=/1>x</a></td><td><a href=/2>y</a></td>", DAY), (f"{at}/1", page.format("Lamp", 3), DAY), (f"{at}/2", page.format("Chair", 4), DAY)]),
        "responses": ("url string, attempt int, requested_at timestamp, status int, body binary", []),
        "url_additions": ("site_id long, url string, added_at timestamp", []),
        "templates": (
            "host string, field string, path string, take string",
            [
                ("OWN.example", field, path, take)
                for field, path, take in [
                    ("container", "main", "classes"), ("title", "main h2.name", "text"), ("price_text", "span#cost", "text"),
                    ("availability_text", "em", "text"), ("rating_tokens", "i.stars", "classes"), ("item_hrefs", "td a", "href"),
                ]
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def test_a_crawl_follows_the_template_of_the_shop(spark, shop):
    found = crawl.crawl_valid_records(spark, shop).collect()
    assert {(r.title, r.price_gbp, r.rating_text, r.availability_text) for r in found} == {("Lamp", 3.0, "Two", "In stock"), ("Chair", 4.0, "Two", "In stock")}


def test_a_page_is_parsed_once(spark, shop):
    spark.conf.set(WORK_DIR_CONF, f"{shop}/work")
    try:
        def parsed() -> list[str]:
            stored = {r.url: r.f.title for r in stored_pages(tables(spark, shop), ["title"]).collect()}
            folders = spark.read.option("recursiveFileLookup", True).parquet(f"{shop}/work")
            return sorted(r.url.rsplit("/", 1)[1] for r in folders.where("f is not null").select("url").collect()), stored

        assert parsed()[0] == parsed()[0] == ["1", "2", "list"]
        more = [("https://own.example/2", "<main><h2 class=name>Stool</h2></main>", DAY - dt.timedelta(days=1)), ("https://own.example/3", "", DAY), ("https://own.example/4", "<p>", None)]
        spark.createDataFrame(more, "url string, html string, fetched_at timestamp").write.mode("append").parquet(f"{shop}/page_store.parquet")
        urls, stored = parsed()
        assert urls == ["1", "2", "2", "4", "list"] and stored["https://own.example/2"] == "Stool"
        assert parsed() == (urls, stored)
    finally:
        spark.conf.unset(WORK_DIR_CONF)
