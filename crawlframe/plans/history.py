"""Jobs over the record history that earlier runs wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.columns import is_iso_datetime
from crawlframe.operators import history
from crawlframe.operators.ranking import rank_within
from crawlframe.sources.tables import tables

NOW = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)


def dedupe_records_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per product URL: the values of its latest run."""
    return history.latest_records(tables(spark, data_dir).record_history)


def order_records_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest records ranked by product URL in plain code-point order.

    Rows are range-partitioned by URL and numbered per range plus the sizes
    of the earlier ranges, so no task holds all rows.
    """
    latest = history.latest_records(tables(spark, data_dir).record_history).select("product_url")
    return rank_within(latest, [], ["product_url"]).select("product_url", "rank")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a product between consecutive runs."""
    return history.price_changes(tables(spark, data_dir).record_history)


def price_range_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and latest price of each product across all runs."""
    return history.price_range(tables(spark, data_dir).record_history)


def validate_iso_fetched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each history row's fetched_at text is an ISO-8601 date-time."""
    return history.iso_check(tables(spark, data_dir).record_history, is_iso_datetime)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the history jobs return; the tests compare the jobs with it.

PRICE_CHANGES_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (product_url, run_started_at) product_url, run_started_at, price_gbp
    FROM record_history
),
seq AS (
    SELECT product_url, run_started_at,
           lag(run_started_at) OVER (PARTITION BY product_url ORDER BY run_started_at) AS previous_run,
           lag(price_gbp) OVER (PARTITION BY product_url ORDER BY run_started_at) AS old_price,
           price_gbp AS new_price
    FROM runs
)
SELECT product_url, run_started_at, previous_run, old_price, new_price, new_price - old_price AS change
FROM seq
WHERE previous_run IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""

PRICE_RANGE_PER_PRODUCT_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (product_url, run_started_at) product_url, run_started_at, price_gbp
    FROM record_history
)
SELECT product_url, min(price_gbp) AS min_price, max(price_gbp) AS max_price,
       arg_max(price_gbp, run_started_at) AS latest_price, count(*) AS runs,
       min(run_started_at) AS first_run, max(run_started_at) AS last_run
FROM runs
GROUP BY product_url
"""

LATEST_RECORDS_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (product_url, run_started_at) * FROM record_history
)
SELECT product_url,
       arg_max_null(title, run_started_at) AS title,
       arg_max_null(price_text, run_started_at) AS price_text,
       arg_max_null(price_gbp, run_started_at) AS price_gbp,
       arg_max_null(availability_text, run_started_at) AS availability_text,
       arg_max_null(rating_text, run_started_at) AS rating_text,
       arg_max_null(description, run_started_at) AS description,
       arg_max_null(source_page, run_started_at) AS source_page,
       arg_max_null(fetched_at, run_started_at) AS fetched_at,
       min(run_started_at) AS first_run,
       count(*) AS runs
FROM runs
GROUP BY product_url
"""

RECORDS_BY_URL_RANK_SQL = """
SELECT product_url, row_number() OVER (ORDER BY product_url) AS rank
FROM (SELECT DISTINCT product_url FROM record_history)
"""


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's versions with the period in which they held, to read the catalogue as it stood at any time."""
    return history.product_versions(tables(spark, data_dir).record_history)


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each shop's price level moved from run to run."""
    return history.shop_price_index(tables(spark, data_dir).record_history)


SALES_SQL = """
WITH runs AS (
    SELECT DISTINCT ON (product_url, run_started_at) product_url, run_started_at, price_gbp,
           TRY_CAST(nullif(regexp_extract(availability_text, '[0-9]+'), '') AS BIGINT) AS counted
    FROM record_history
),
known AS (SELECT product_url, run_started_at, price_gbp, counted AS stock FROM runs WHERE counted <= 1000000000),
steps AS (
    SELECT product_url, run_started_at,
           lag(stock) OVER w - stock AS fall,
           CASE WHEN lag(price_gbp) OVER w BETWEEN 0 AND 1e308 THEN lag(price_gbp) OVER w END AS price
    FROM known WINDOW w AS (PARTITION BY product_url ORDER BY run_started_at)
)
SELECT lower(regexp_extract(product_url, '//([^/?#]*)', 1)) AS host, run_started_at,
       count(steps.product_url) AS products,
       coalesce(sum(fall) FILTER (WHERE fall > 0), 0) AS units_sold,
       coalesce(sum(-fall) FILTER (WHERE fall < 0), 0) AS units_restocked,
       coalesce(sum(fall * price) FILTER (WHERE fall > 0), 0) AS revenue_gbp
FROM runs LEFT JOIN steps USING (product_url, run_started_at)
GROUP BY ALL
"""

MISSED_CHANGES_SQL = f"""
WITH runs AS (
    SELECT product_url, count(DISTINCT run_started_at) AS n,
           epoch_us(max(run_started_at)) - epoch_us(min(run_started_at)) AS us, max(run_started_at) AS last_run
    FROM record_history GROUP BY product_url
),
changed AS (SELECT product_url, count(*) AS n FROM ({PRICE_CHANGES_SQL}) GROUP BY product_url),
fetched AS (SELECT url, max(fetched_at) AS at FROM page_store WHERE html <> '' GROUP BY url),
products AS (
    SELECT r.product_url, lower(regexp_extract(r.product_url, '//([^/?#]*)', 1)) AS host, coalesce(c.n, 0) AS changes,
           us / 86400e6 AS watched_days, greatest(last_run, f.at) AS last_seen
    FROM runs r LEFT JOIN changed c USING (product_url) LEFT JOIN fetched f ON f.url = r.product_url
),
shops AS (SELECT host, sum(changes) AS changes, sum(watched_days) AS days FROM products GROUP BY host)
SELECT product_url, p.changes, watched_days, last_seen,
       greatest(epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(last_seen), 0) / 86400e6
       * CASE WHEN watched_days > 0 THEN p.changes / watched_days WHEN days > 0 THEN s.changes / days ELSE 0 END AS expected_changes
FROM products p LEFT JOIN shops s USING (host)
"""


def estimate_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop sold between its recorded runs, in units and pounds."""
    return history.shop_sales(tables(spark, data_dir).record_history)


def price_refetch_priority(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """The price changes that were probably missed for each recorded product, to fetch the most promising pages first."""
    t = tables(spark, data_dir)
    return history.missed_changes(t.record_history, t.page_store, now)
