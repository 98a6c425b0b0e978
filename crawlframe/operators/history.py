"""Record history: one row per product and run, written by earlier runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.columns import host_of
from crawlframe.operators.records import RECORD_FIELDS

HISTORY_COLUMNS = ["product_url", "run_started_at"] + [f for f in RECORD_FIELDS if f != "product_url"]
COMPARED_FIELDS = ["title", "price_text", "price_gbp", "availability_text", "rating_text", "description"]


def distinct_runs(history: DataFrame) -> DataFrame:
    """Repeated rows collapse: rows of one product and run are copies."""
    return history.dropDuplicates(["product_url", "run_started_at"])


def latest_records(history: DataFrame) -> DataFrame:
    """One record per product: the values of its latest run, plus first run and run count."""
    values = [f for f in RECORD_FIELDS if f != "product_url"]
    return (
        distinct_runs(history)
        .groupBy("product_url")
        .agg(
            F.max_by(F.struct(*values), "run_started_at").alias("r"),
            F.min("run_started_at").alias("first_run"),
            F.count("*").alias("runs"),
        )
        .select("product_url", *[F.col(f"r.{v}").alias(v) for v in values], "first_run", "runs")
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Every run whose price differs from the product's previous run."""
    w = Window.partitionBy("product_url").orderBy("run_started_at")
    runs = distinct_runs(history).select(
        "product_url",
        "run_started_at",
        F.lag("run_started_at").over(w).alias("previous_run"),
        F.lag("price_gbp").over(w).alias("old_price"),
        F.col("price_gbp").alias("new_price"),
    )
    return runs.where(F.col("previous_run").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        "product_url",
        "run_started_at",
        "previous_run",
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
    )


def last_price_before(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Adds to ``pages`` (one row per ``url``, with ``fetched_at``) the latest run recorded before each page's fetch.

    ``recorded_at`` is that run and ``old_price`` its price; both are null for a page without an earlier record.
    """
    times = pages.select("url", "fetched_at")
    runs = history.select(F.col("product_url").alias("url"), "run_started_at", "price_gbp")
    earlier = times.join(runs, "url").where(F.col("run_started_at") < F.col("fetched_at"))
    last = earlier.groupBy("url").agg(
        F.max("run_started_at").alias("recorded_at"), F.max_by("price_gbp", "run_started_at").alias("old_price")
    )
    return pages.join(last, "url", "left")


def price_range(history: DataFrame) -> DataFrame:
    """Per product: lowest, highest and latest price, runs, first and last run."""
    return (
        distinct_runs(history)
        .groupBy("product_url")
        .agg(
            F.min("price_gbp").alias("min_price"),
            F.max("price_gbp").alias("max_price"),
            F.max_by("price_gbp", "run_started_at").alias("latest_price"),
            F.count("*").alias("runs"),
            F.min("run_started_at").alias("first_run"),
            F.max("run_started_at").alias("last_run"),
        )
    )


VERSION_FIELDS = ["title", "price_text", "price_gbp", "rating_text", "description"]


def product_versions(history: DataFrame) -> DataFrame:
    """Stretches of successive runs in which a product's ``VERSION_FIELDS`` stay the same.

    ``valid_to`` is the start of the next version, null for the last. Runs without the product end nothing. The windows
    hold one product's runs, one row per run.
    """
    runs = Window.partitionBy("product_url").orderBy("run_started_at")
    values = F.struct(*VERSION_FIELDS)
    rows = distinct_runs(history).select("product_url", "run_started_at", *VERSION_FIELDS)
    starts = F.lag("run_started_at").over(runs).isNull() | ~F.lag(values).over(runs).eqNullSafe(values)
    numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("version", F.sum("_starts").over(runs).cast("int"))
    versions = numbered.groupBy("product_url", "version").agg(
        F.min("run_started_at").alias("valid_from"),
        F.count("*").alias("runs"),
        F.min_by(values, "run_started_at").alias("_values"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("product_url").orderBy("version"))
    return versions.select("product_url", "version", "valid_from", next_start.alias("valid_to"), "runs", "_values.*")


def shop_price_index(history: DataFrame) -> DataFrame:
    """Per shop (host) and run, a chained index of its prices: 100 in the first run.

    Each run is compared with the shop's previous one over the products that have a positive price in both
    (``matched``); ``relative`` is the geometric mean of their price ratios. Products that come or go do not move the
    index. Only the list of a shop's runs is ordered as a whole.
    """
    rows = distinct_runs(history).select(host_of("product_url").alias("host"), "product_url", "run_started_at", "price_gbp")
    by_run = Window.partitionBy("host").orderBy("run_started_at")
    runs = rows.select("host", "run_started_at").distinct().withColumn("_before", F.lag("run_started_at").over(by_run))
    by_product = Window.partitionBy("product_url").orderBy("run_started_at")
    priced = rows.where((F.col("price_gbp") > 0) & (F.col("price_gbp") < float("inf")))
    steps = priced.select(
        "host",
        "run_started_at",
        F.lag("run_started_at").over(by_product).alias("_last"),
        (F.ln("price_gbp") - F.ln(F.lag("price_gbp").over(by_product))).alias("_step"),
    )
    moved = steps.join(runs, ["host", "run_started_at"]).where(F.col("_last") == F.col("_before"))
    means = moved.groupBy("host", "run_started_at").agg(F.count("*").alias("matched"), F.avg("_step").alias("_step"))
    return runs.join(means, ["host", "run_started_at"], "left").select(
        "host",
        "run_started_at",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.exp("_step").alias("relative"),
        (100 * F.exp(F.coalesce(F.sum("_step").over(by_run), F.lit(0.0)))).alias("price_index"),
    )


MOST_STOCK = 1_000_000_000  # higher counts are taken for other numbers, such as codes


def shop_sales(history: DataFrame) -> DataFrame:
    """Units that each shop (host) sold and restocked between its runs, read from the stock counts of its products.

    A product is compared with its last run that had a count. What was sold counts at the price of that earlier run. All
    comparisons stay within one product, so a large shop is no hot key.
    """
    count = F.regexp_extract("availability_text", "[0-9]+", 0).try_cast("bigint")
    rows = distinct_runs(history).select(
        "product_url", "run_started_at", "price_gbp", F.when(count <= MOST_STOCK, count).alias("stock")
    )
    earlier = Window.partitionBy("product_url").orderBy("run_started_at").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("stock").isNotNull(), F.struct("stock", "price_gbp"))
    rows = rows.withColumn("before", F.last(known, ignorenulls=True).over(earlier))
    fall = F.col("before.stock") - F.col("stock")
    price = F.when((F.col("before.price_gbp") >= 0) & (F.col("before.price_gbp") < float("inf")), F.col("before.price_gbp"))
    sums = {"units_sold": F.when(fall > 0, fall), "units_restocked": F.when(fall < 0, -fall), "revenue_gbp": F.when(fall > 0, fall * price)}
    return rows.groupBy(host_of("product_url").alias("host"), "run_started_at").agg(
        F.count("stock").alias("products"),
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()],
    )


def missed_changes(history: DataFrame, store: DataFrame, now: datetime) -> DataFrame:
    """Per product, how many price changes are to be expected since anybody last looked at it.

    A product's rate of changes a day comes from its own runs; one that was seen in a single run takes the rate of its shop.
    A stored page counts as a look, whatever its price. Pages are only counted by time; their text is not moved.
    """
    runs = Window.partitionBy("product_url").orderBy("run_started_at")
    changed = F.lag("run_started_at").over(runs).isNotNull() & ~F.lag("price_gbp").over(runs).eqNullSafe(F.col("price_gbp"))
    products = (
        distinct_runs(history)
        .select("product_url", "run_started_at", changed.alias("changed"))
        .groupBy("product_url")
        .agg(F.count_if("changed").alias("changes"), F.min("run_started_at").alias("first_run"), F.max("run_started_at").alias("last_run"))
        .withColumn("watched_days", _days("first_run", "last_run"))
        .withColumn("host", host_of("product_url"))
    )
    by_shop = products.groupBy("host").agg(F.try_divide(F.sum("changes"), F.sum("watched_days")).alias("shop_rate"))
    fetched = store.where(F.length("html") > 0).groupBy(F.col("url").alias("product_url")).agg(F.max("fetched_at").alias("fetched_at"))
    rate = F.when(F.col("watched_days") > 0, F.col("changes") / F.col("watched_days")).otherwise(F.coalesce("shop_rate", F.lit(0.0)))
    seen = products.join(fetched, "product_url", "left").join(by_shop, "host", "left").withColumn("last_seen", F.greatest("last_run", "fetched_at"))
    age = F.greatest(_days("last_seen", F.lit(now).cast("timestamp")), F.lit(0.0))
    return seen.select("product_url", "changes", "watched_days", "last_seen", (rate * age).alias("expected_changes"))


def _days(start: str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 86_400e6


def one_per_product(records: DataFrame) -> DataFrame:
    """One record per product URL: where several sites have one, that of the smallest ``site_id``."""
    values = [c for c in records.columns if c not in ("product_url", "site_id")]
    chosen = records.groupBy("product_url").agg(F.min_by(F.struct(*values), "site_id").alias("r"))
    return chosen.select("product_url", "r.*")


def compare_runs(current: DataFrame, previous: DataFrame) -> DataFrame:
    """new / gone / changed / same per product, with the fields that changed."""
    cur = current.select("product_url", F.struct(*COMPARED_FIELDS).alias("cur"))
    prev = previous.select("product_url", F.struct(*COMPARED_FIELDS).alias("prev"))
    joined = cur.join(prev, "product_url", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"cur.{f}").eqNullSafe(F.col(f"prev.{f}")), F.lit(f)) for f in COMPARED_FIELDS])
    )
    change = (
        F.when(F.col("prev").isNull(), "new")
        .when(F.col("cur").isNull(), "gone")
        .when(F.size(diffs) > 0, "changed")
        .otherwise("same")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "product_url",
        change.alias("change"),
        F.when(change == "changed", diffs).otherwise(empty).alias("changed_fields"),
    )


def merge_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: a (product, run) present in both takes the new row; others stay as they are."""
    new = new_rows.select(*HISTORY_COLUMNS)
    kept = distinct_runs(history).select(*HISTORY_COLUMNS).join(
        new.select("product_url", "run_started_at"), ["product_url", "run_started_at"], "left_anti"
    )
    return kept.unionByName(distinct_runs(new))


def iso_check(history: DataFrame, is_iso) -> DataFrame:
    return distinct_runs(history).select(
        "product_url", "run_started_at", "fetched_at", is_iso(F.col("fetched_at")).alias("ok")
    )
