"""Discovery: listing pages, item links, URL dedup and the frontier.

Listing chains are walked by *pointer doubling*: jump tables that skip 2^k
pages are built by joining the previous table with itself, so a chain of N
listing pages needs about log2(N) rounds instead of N, and every join serves
all chains of all sites at once. Each round's tables are written to the
shared checkpoint folder, which cuts their lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crawlframe.functions.columns import canonical_url
from crawlframe.operators.ranking import rank_within
from crawlframe.session import stash

DEFAULT_MAX_PAGES = 3
CHAIN = ["site_id", "start_ord"]
ORDER = ["start_ord", "depth", "pos"]


def distinct_start_pages(start_pages: DataFrame, sites: DataFrame, profiles: tuple[str, ...]) -> DataFrame:
    """Start pages of sites whose profile is in ``profiles``; copies collapse.

    Columns: ``site_id, start_ord, url, cap`` where ``cap`` is the site's
    ``max_pages`` (null means the default of 3).
    """
    chosen = sites.where(F.col("profile").isin(*profiles)).select(
        "site_id", F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)).alias("cap")
    )
    return (
        start_pages.select("site_id", "start_ord", "url")
        .dropDuplicates(["site_id", "start_ord"])
        .join(chosen, "site_id")
    )


def _compose(jump: DataFrame) -> DataFrame:
    """The jump table of twice the distance: ``u -> v -> w`` becomes ``u -> w``."""
    return (
        jump.alias("a")
        .join(jump.alias("b"), F.col("a.v") == F.col("b.u"))
        .select(F.col("a.u").alias("u"), F.col("b.v").alias("v"))
    )


def _first_visits(rows: DataFrame) -> DataFrame:
    """Each chain's positions up to the one before its first revisited URL.

    The walk is deterministic, so everything after the first revisit only repeats what came before:
    keeping each URL's first position keeps exactly the positions before it. No task sees a whole chain.
    """
    return rows.groupBy(*CHAIN, "url", "cap").agg(F.min("depth").alias("depth")).select(*CHAIN, "depth", "url", "cap")


def walk_chains(starts: DataFrame, edges: DataFrame, stored: DataFrame, capped: bool = True) -> DataFrame:
    """Follow next links from every start page.

    ``starts``: ``site_id, start_ord, url, cap``. ``edges``: ``url, next_url``
    for stored pages that have a resolvable next link. ``stored``: distinct
    URLs with a page. A chain continues from a stored page to its next URL
    while the depth is below ``cap`` (ignored when ``capped`` is false) and
    the next URL was not visited in the same chain.

    Forward pointer doubling: after round k every chain holds its positions
    1 .. 2^k, and the jump table maps a page to the page 2^k links further on.
    Joining the positions with the table gives positions 2^k + 1 .. 2^(k+1),
    and the table joined with itself gives the next table. The rounds stop as
    soon as no chain fills all 2^(k+1) positions, so the work grows with the
    log of the longest real chain, whatever the number of pages. Positions
    and tables are written to the shared checkpoint folder each round, which
    keeps every plan short and survives lost executors.

    Returns ``site_id, start_ord, depth, url, stored``.
    """
    cap = F.col("cap") if capped else F.lit(None).cast("int")
    rows = starts.select(*CHAIN, F.lit(1).alias("depth"), "url", cap.alias("cap"))
    jump = stash(edges.select(F.col("url").alias("u"), F.col("next_url").alias("v")), "jump")
    step = 1
    while True:
        ahead = rows.join(jump, rows["url"] == jump["u"]).select(
            *CHAIN, (F.col("depth") + step).alias("depth"), F.col("v").alias("url"), "cap"
        )
        grown = rows.unionByName(ahead).where(F.col("cap").isNull() | (F.col("depth") <= F.col("cap")))
        step *= 2
        # Counted while the round is written, so the stop test costs no extra job.
        filled = Observation()
        counted = _first_visits(grown).observe(filled, F.count_if(F.col("depth") == step).alias("n"))
        rows = stash(counted, "walk")
        if filled.get["n"] == 0:
            break
        jump = stash(_compose(jump), "jump")
    marks = stored.select("url", F.lit(True).alias("stored"))
    return rows.join(marks, "url", "left").select(
        *CHAIN, "depth", "url", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def continue_chains(walk: DataFrame, starts: DataFrame, edges: DataFrame, stored: DataFrame) -> DataFrame:
    """The capped ``walk_chains`` of the same starts after pages were added to the store, given the ``walk`` before that.

    A chain can only go on where it ended at a page that was missing and has arrived since. It is walked from that page, with
    what is left of its cap, up to the first URL that the chain had visited before. All other chains stay as they are.
    """
    arrived = walk.where(~F.col("stored")).join(stored.select("url"), "url", "left_semi")
    left = (F.col("cap") - F.col("depth") + 1).alias("cap")
    ends = stash(arrived.join(starts.select(*CHAIN, "cap"), CHAIN).select(*CHAIN, "url", left, (F.col("depth") - 1).alias("before")), "chain_ends")
    if ends.isEmpty():
        return walk
    further = walk_chains(ends, edges, stored).join(ends.select(*CHAIN, "before"), CHAIN)
    further = further.withColumn("depth", F.col("depth") + F.col("before")).drop("before")
    visited = walk.join(ends, [*CHAIN, "url"], "left_anti")
    return visited.unionByName(further.join(visited, [*CHAIN, "url"], "left_anti"))


def page_edges(pages: DataFrame) -> DataFrame:
    """``url, next_url`` of parsed pages with a resolvable next link."""
    return pages.where(F.col("f.next_url").isNotNull()).select("url", F.col("f.next_url").alias("next_url"))


def next_page_edges(pages: DataFrame) -> DataFrame:
    """Pages with a next anchor: ``url, next_href, next_url``."""
    return pages.where(F.col("f.next_found")).select(
        "url", F.col("f.next_href").alias("next_href"), F.col("f.next_url").alias("next_url")
    )


def follow_pagination(start_pages, sites, pages, capped: bool = True) -> DataFrame:
    """Listing pages reached from the start pages of follow-next sites (profiles a and c)."""
    starts = distinct_start_pages(start_pages, sites, ("a", "c"))
    return walk_chains(starts, page_edges(pages), pages.select("url"), capped=capped)


def continue_pagination(walk, start_pages, sites, pages) -> DataFrame:
    """``follow_pagination`` after pages were added, given the ``walk`` before that."""
    starts = distinct_start_pages(start_pages, sites, ("a", "c"))
    return continue_chains(walk, starts, page_edges(pages), pages.select("url"))


def chain_report(walk: DataFrame, starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Per chain: pages walked, the deepest URL and why the walk stopped."""
    last = walk.groupBy(*CHAIN).agg(
        F.count("*").alias("pages"),
        F.max_by(F.struct("depth", "url", "stored"), "depth").alias("last"),
    )
    nexts = page_edges(pages).select(F.col("url").alias("_u"), "next_url")
    visited = walk.select(*CHAIN, F.col("url").alias("next_url"), F.lit(True).alias("_visited")).distinct()
    caps = starts.select(*CHAIN, "cap")
    joined = (
        last.join(caps, CHAIN, "left")
        .join(nexts, F.col("last.url") == F.col("_u"), "left")
        .join(visited, CHAIN + ["next_url"], "left")
    )
    ended = (
        F.when(~F.col("last.stored"), "not_stored")
        .when((F.col("last.depth") >= F.col("cap")) & F.col("next_url").isNotNull(), "cap")
        .when(F.col("_visited"), "loop")
        .otherwise("no_next")
    )
    return joined.select(*CHAIN, "pages", F.col("last.url").alias("last_url"), ended.alias("ended"))


def select_fixed_listings(start_pages, sites, pages) -> DataFrame:
    """Profile-b listing pages: every distinct start page, found or not."""
    starts = distinct_start_pages(start_pages, sites, ("b",))
    found = pages.select("url", F.lit(True).alias("_found"))
    return (
        starts.join(found, "url", "left")
        .select(
            "site_id",
            "start_ord",
            "url",
            F.coalesce("_found", F.lit(False)).alias("found"),
        )
        .withColumn("reason", F.when(~F.col("found"), F.lit("not_stored")))
    )


def item_link_rows(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Every item anchor of every stored listing page, resolved or not.

    Columns: ``site_id, start_ord, depth, pos, source_page, href, url``
    (``url`` is null when the href cannot be resolved).
    """
    used = listings.where("stored").select("site_id", "start_ord", "depth", F.col("url").alias("source_page"))
    anchors = pages.select(
        F.col("url").alias("source_page"),
        F.arrays_zip(F.col("f.item_hrefs").alias("href"), F.col("f.item_urls").alias("url")).alias("items"),
    )
    return used.join(anchors, "source_page").select(
        "site_id", "start_ord", "depth", "source_page", F.posexplode("items").alias("pos0", "item")
    ).select(
        "site_id",
        "start_ord",
        "depth",
        (F.col("pos0") + 1).alias("pos"),
        "source_page",
        F.col("item.href").alias("href"),
        F.col("item.url").alias("url"),
    )


def links(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolved item links: ``site_id, url, source_page, start_ord, depth, pos``."""
    return item_link_rows(listings, pages).where(F.col("url").isNotNull()).drop("href")


def dedupe_links_exact(link_rows: DataFrame) -> DataFrame:
    """One row per exact (site, url); the first link by (start_ord, depth, pos) wins."""
    return (
        link_rows.groupBy("site_id", "url")
        .agg(F.min(F.struct(*ORDER, "source_page")).alias("first"), F.count("*").alias("links"))
        .select(
            "site_id",
            "url",
            F.col("first.source_page").alias("source_page"),
            F.col("first.start_ord").alias("start_ord"),
            F.col("first.depth").alias("depth"),
            F.col("first.pos").alias("pos"),
            "links",
        )
    )


def dedupe_links_canonical(link_rows: DataFrame) -> DataFrame:
    """One row per (site, canonical url): last spelling seen, first source page."""
    order = F.struct(*ORDER)
    return (
        link_rows.withColumn("canonical_url", canonical_url("url"))
        .groupBy("site_id", "canonical_url")
        .agg(
            F.max_by("url", order).alias("url"),
            F.min_by("source_page", order).alias("source_page"),
            F.min(order).alias("first"),
        )
        .select(
            "site_id",
            "canonical_url",
            "url",
            "source_page",
            F.col("first.start_ord").alias("start_ord"),
            F.col("first.depth").alias("depth"),
            F.col("first.pos").alias("pos"),
        )
    )


def rank_by_discovery(frontier: DataFrame) -> DataFrame:
    """Rank each site's links by (start_ord, depth, pos), never by URL text."""
    ranked = rank_within(frontier.select("site_id", "url", *ORDER), ["site_id"], list(ORDER))
    return ranked.select("site_id", "url", "rank")


def first_start_page(start_pages: DataFrame) -> DataFrame:
    """``site_id, source_page``: the start page with the smallest ``start_ord``."""
    return start_pages.groupBy("site_id").agg(F.min_by("url", "start_ord").alias("source_page"))


def add_extra_urls(frontier: DataFrame, additions: DataFrame, start_pages: DataFrame, if_absent: bool = False) -> DataFrame:
    """Append operator-supplied URLs after a site's frontier.

    Every distinct (site, url) addition is attributed to the site's first start
    page; ``new_url`` tells whether the frontier lacked exactly that URL. With
    ``if_absent`` only the new ones are appended.
    Returns ``site_id, url, added, source_page, new_url``.
    """
    known = frontier.select("site_id", "url", F.lit(True).alias("_known"))
    extra = (
        additions.groupBy("site_id", "url")
        .agg(F.min("added_at").alias("added_at"))
        .join(first_start_page(start_pages), "site_id", "left")
        .join(known, ["site_id", "url"], "left")
        .select(
            "site_id",
            "url",
            F.lit(True).alias("added"),
            "source_page",
            F.col("_known").isNull().alias("new_url"),
        )
    )
    if if_absent:
        extra = extra.where("new_url")
    base = frontier.select("site_id", "url", F.lit(False).alias("added"), "source_page", F.lit(False).alias("new_url"))
    return base.unionByName(extra)


def crawl_frontier(link_rows: DataFrame, additions: DataFrame, start_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """The frontier each site's profile asks for.

    Profiles a and c keep exact URLs plus operator additions (c only new ones,
    which gives the same set of keys); profile b keeps one spelling per
    canonical URL and takes no additions.
    Returns ``site_id, url, source_page, from_addition``.
    """
    profile = sites.select("site_id", "profile")
    with_profile = link_rows.join(profile, "site_id")
    exact = dedupe_links_exact(with_profile.where(F.col("profile") != "b").drop("profile"))
    canonical = dedupe_links_canonical(with_profile.where(F.col("profile") == "b").drop("profile"))
    extra_sites = profile.where(F.col("profile").isin("a", "c")).select("site_id")
    appended = add_extra_urls(
        exact, additions.join(extra_sites, "site_id", "left_semi"), start_pages, if_absent=True
    )
    exact_rows = appended.select("site_id", "url", "source_page", F.col("added").alias("from_addition"))
    canonical_rows = canonical.select("site_id", "url", "source_page", F.lit(False).alias("from_addition"))
    return exact_rows.unionByName(canonical_rows)


def discovery_summary(sites: DataFrame, listings: DataFrame, link_rows: DataFrame) -> DataFrame:
    """Per site: stored listing pages visited, links found and distinct URLs."""
    visited = listings.where("stored").groupBy("site_id").agg(F.count("*").alias("listing_pages"))
    found = link_rows.groupBy("site_id").agg(
        F.count("*").alias("links"), F.count_distinct("url").alias("unique_urls")
    )
    return (
        sites.select("site_id")
        .join(visited, "site_id", "left")
        .join(found, "site_id", "left")
        .select(
            "site_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listing_pages", "links", "unique_urls")],
        )
    )
