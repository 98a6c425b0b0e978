"""Reads named fields from lenient HTML by paths that are given as data.

A template is a list of ``(field, path, take)`` rows. All its paths are compiled into one automaton that runs over
the open tags while a page is read, so a page is read once whatever the number of fields, and no tree is built. This is a
per-row helper, called from Arrow-batched pandas UDFs (see ``crawlframe.functions.udfs``).

A path is a list of steps such as ``table.prices td#now``: a tag, classes and an id, each optional. A step matches at any
depth inside the one before it, or, after ``~``, a later sibling of it. A step that ends in ``:first`` matches only
once in a page. ``take`` says what a match gives:

* ``text``, ``spaced text``: the text of the first match, its parts joined by nothing or by a space;
* ``classes``: the class list of the first match;
* ``href``: the link of every match that has one; ``first href``: that of the first match, null if it has none;
* ``box``, ``box text``: every match of a ``box`` path encloses what belongs together, such as one product of a list. The first ``box
  text`` in the box nearest around a link belongs to that link.

Markup rules (chosen to match how shops' broken pages are usually read):

* tag and attribute names ignore case; class tokens match case-sensitively;
* ``<p>`` never closes implicitly; void elements never hold children;
* an end tag closes its nearest open element of that name, stray ones are ignored;
* entities are decoded in text and attribute values;
* text is every descendant text node outside comments, scripts and styles,
  each stripped of white space, empties dropped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from urllib.parse import urljoin

# HTML void elements (including legacy ones): they never contain children.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose text is never part of a field's text.
SKIPPED_TEXT_ELEMENTS = frozenset(("script", "style"))

TEXTS = {"text": "", "spaced text": " "}
REPEATED = ("href", "box", "box text")  # these take every match, the others only the first
TAKES = (*TEXTS, *REPEATED, "classes", "first href")

# The template of shops that have none of their own.
DEFAULT_TEMPLATE = (
    ("container", "div.product_main", "classes"),
    ("title", "div.product_main:first h1", "text"),
    ("price_text", "div.product_main:first p.price_color", "text"),
    ("availability_text", "div.product_main:first p.instock.availability", "spaced text"),
    ("availability_compact", "div.product_main:first p.instock.availability", "text"),
    ("rating_tokens", "div.product_main:first p.star-rating", "classes"),
    ("description_div", "div#product_description:first ~ p", "text"),
    ("description_any", "#product_description:first ~ p", "text"),
    ("page_title", "div.product_main h1", "text"),
    ("page_price_text", "p.price_color", "text"),
    ("page_availability_text", "p.instock.availability", "spaced text"),
    ("page_rating_tokens", "p.star-rating", "classes"),
    ("first_h1", "h1", "text"),
    ("item_box", "article.product_pod", "box"),
    ("item_price_texts", "article.product_pod p.price_color", "box text"),
    ("item_hrefs", "article.product_pod h3 a", "href"),
    ("next_href", "li.next a", "first href"),
    ("anchor_hrefs", "a", "href"),
)

_STEP = re.compile(r"([^\s.#:~]*)((?:[.#][^\s.#:~]+)*)(:first)?")


class Template:
    """The automaton of a template's paths.

    Each step of each path is one bit, and a path's bits follow each other. A set of bits says which steps an element may
    match; those that it does match, moved by one, are the steps that wait for its children or later siblings.
    """

    def __init__(self, rows: Iterable[tuple[str, str, str]]):
        self.rows = list(rows)
        self.steps: list[tuple[str, list[str], list[str]]] = []
        self.start = self.last = self.to_siblings = self.once = 0
        self.field_of: dict[int, int] = {}
        self.known: dict[tuple, int] = {}
        for row, (field, path, take) in enumerate(self.rows):
            if take not in TAKES:
                raise ValueError(f"{field}: cannot take {take!r}")
            self.start |= 1 << len(self.steps)
            words = path.split()
            if not words or "~" in (words[0], words[-1]):
                raise ValueError(f"{field}: cannot read the path {path!r}")
            for at, word in enumerate(words):
                if word == "~":
                    continue
                bit = 1 << len(self.steps)
                found = _STEP.fullmatch(word)
                if not found:
                    raise ValueError(f"{field}: cannot read the path {path!r}")
                marks = re.findall(r"([.#])([^.#]+)", found[2])
                self.steps.append((found[1].lower(), [name for kind, name in marks if kind == "."], [name for kind, name in marks if kind == "#"]))
                self.once |= bit * bool(found[3])
                self.to_siblings |= bit * (words[at + 1 : at + 2] == ["~"])
            self.last |= bit
            self.field_of[bit] = row
            if take not in REPEATED:
                self.once |= bit

    def matches(self, tag: str, classes: str | None, own_id: str | None) -> int:
        """The steps that an element fits, wherever it stands."""
        key = (tag, classes, own_id)
        found = self.known.get(key)
        if found is None:
            tokens = (classes or "").split()
            found = sum(
                1 << i
                for i, (name, needed, ids) in enumerate(self.steps)
                if name in ("", tag) and all(c in tokens for c in needed) and all(x == own_id for x in ids)
            )
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[key] = found
        return found


@lru_cache(1000)
def compile_template(rows: tuple[tuple[str, str, str], ...]) -> Template:
    """The automaton of a template, made once for each worker."""
    return Template(rows)


class _PageReader(HTMLParser):
    """Runs a template's automaton over one page.

    For each open element it knows the steps that wait for anything inside it, and those that wait for its children
    only. A run of text between markup is one text node, though the parser may hand it over in pieces.
    """

    def __init__(self, template: Template) -> None:
        super().__init__(convert_charrefs=True)
        self.template = template
        self.found: dict[int, list] = {}
        self.spent = 0
        self.tags = ["[document]"]
        self.inside = [template.start]
        self.children = [0]
        self.open_tags = Counter()
        self.taking: list[tuple[int, list[str]]] = []  # depth of an element whose text is wanted, and its text nodes
        self.run: list[str] = []
        self.boxes: list[tuple[int, list[list[str]]]] = []  # depth of each open box, and its text once found
        self.box_of: dict[int, list[list[list[str]]]] = {}  # for each link, the box around it

    def _end_text(self) -> None:
        if self.run:
            text = "".join(self.run).strip()
            self.run = []
            if text:
                for _, parts in self.taking:
                    parts.append(text)

    def _open(self, tag: str, attrs: list, holds: bool) -> None:
        self._end_text()
        waiting, template = self.inside[-1], self.template
        named = {}
        for name, value in attrs:
            named[name] = "" if value is None else value
        fits = (waiting | self.children[-1]) & template.matches(tag, named.get("class"), named.get("id")) & ~self.spent
        if fits:
            self.spent |= fits & template.once
            done = fits & template.last
            aside = fits & template.to_siblings
            self.children[-1] |= aside << 1
            waiting |= (fits ^ done ^ aside) << 1
            while done:
                bit = done & -done
                done ^= bit
                self._take(template.field_of[bit], named, holds)
        if holds:
            self.tags.append(tag)
            self.inside.append(waiting)
            self.children.append(0)
            self.open_tags[tag] += 1

    def _take(self, row: int, named: dict[str, str], holds: bool) -> None:
        take = self.template.rows[row][2]
        if take == "href":
            if "href" in named:
                self.found.setdefault(row, []).append(named["href"])
                self.box_of.setdefault(row, []).append(self.boxes[-1][1] if self.boxes else [])
        elif take == "box":
            self.found[row] = []
            if holds:
                self.boxes.append((len(self.tags), []))
        elif take == "box text":
            parts = []
            for _, texts in self.boxes:
                if not texts:
                    texts.append(parts)
            if holds:
                self.taking.append((len(self.tags), parts))
        elif take == "first href":
            self.found[row] = [named.get("href")]
        elif take == "classes":
            self.found[row] = (named.get("class") or "").split()
        else:
            self.found[row] = parts = []
            if holds:
                self.taking.append((len(self.tags), parts))

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag not in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        self._end_text()
        while self.open_tags[tag]:
            closed = self.tags.pop()
            self.inside.pop()
            self.children.pop()
            self.open_tags[closed] -= 1
            if closed == tag:
                break
        while self.taking and self.taking[-1][0] >= len(self.tags):
            self.taking.pop()
        while self.boxes and self.boxes[-1][0] >= len(self.tags):
            self.boxes.pop()

    def handle_data(self, data):
        if self.taking and self.tags[-1] not in SKIPPED_TEXT_ELEMENTS:
            self.run.append(data)

    def handle_comment(self, data):
        self._end_text()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_marked_section(self, i, report=1):
        """A broken ``<![`` section is read as a comment, so the page goes on after it."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def read_fields(html: str | None, template: Template, beside: str | None = None) -> dict[str, object]:
    """Each field's value: a text, a class list, or links. Fields that are not found are left out.

    With ``beside``, the name of a field of links, ``box_texts`` gives the text that belongs to each of them, null where there is none.

    A page that cannot be read to its end has no fields, never half of them, so it counts as failed. Of several paths for one
    field, the first that is found counts.
    """
    reader = _PageReader(template)
    try:
        reader.feed(html or "")
        reader.close()
    except (AssertionError, ValueError):
        return {}
    reader._end_text()
    values: dict[str, object] = {}
    for row, found in sorted(reader.found.items()):
        field, _, take = template.rows[row]
        if field == beside and field not in values:
            values["box_texts"] = ["".join(texts[0]) if texts else None for texts in reader.box_of[row]]
        values.setdefault(field, TEXTS[take].join(found) if take in TEXTS else found)
    return values


def own_template(changes: Iterable[tuple[str, str, str]]) -> tuple[tuple[str, str, str], ...]:
    """The default template with the paths of some fields replaced; a field may get several."""
    rows = defaultdict(list)
    for row in changes:
        rows[row[0]].append(tuple(row))
    kept = [row for row in DEFAULT_TEMPLATE if row[0] not in rows]
    return (*kept, *[row for field in rows.values() for row in field])


def resolve_href(base: str | None, href: str | None) -> str | None:
    """RFC 3986 reference resolution as the standard library does it; None on failure."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def page_features(url: str | None, html: str | None, template: tuple[tuple[str, str, str], ...] = DEFAULT_TEMPLATE) -> dict:
    """Every field the extraction jobs read from one page, from a single pass over it."""
    found = read_fields(html, compile_template(template), beside="item_hrefs")
    items = [item for item in zip(found.get("item_hrefs", []), found.get("box_texts", [])) if item[0].strip()]
    item_hrefs = [href for href, _ in items]
    next_link = found.get("next_href", [])
    next_href = next_link[0] if next_link else None
    features = {field: found.get(field) for field, _, _ in DEFAULT_TEMPLATE if field not in ("container", "item_box")}
    return features | {
        "has_container": "container" in found,
        "is_listing": "item_box" in found,
        "item_hrefs": item_hrefs,
        "item_price_texts": [text for _, text in items],
        "item_urls": [resolve_href(url, href) for href in item_hrefs],
        "next_found": bool(next_link),
        "next_href": next_href,
        "next_url": resolve_href(url, next_href),
        "anchor_hrefs": found.get("anchor_hrefs", []),
    }
