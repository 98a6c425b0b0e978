"""The fetcher's request log: outcomes, retries, request spacing and host health.

The engine never makes requests. An outside fetcher works through the list of
pending URLs and logs every attempt; these jobs read that log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.columns import host_of
from crawlframe.operators.ranking import previous_within, rank_within

DEFAULT_MIN_GAP_S = 0.5
RETRY_GAP_S = 1.0
RETRY_BUDGET = 1  # retries after the first attempt


def distinct_attempts(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per (url, attempt); repeated log rows are copies.

    Rows are hash-partitioned by URL, which also serves the per-URL
    aggregations and joins that follow, so the log is shuffled once. A URL
    has only a few attempts, so this partitioning cannot be skewed by a
    large host.
    """
    cols = ["url", "attempt", "requested_at", "status"] + (["body"] if with_body else [])
    return responses.select(*cols).repartition("url").dropDuplicates(["url", "attempt"])


def label_attempt(status: Column, policy: Column) -> Column:
    """'ok', 'permanent' or 'retryable' for one attempt under a retry policy.

    ``any``: only 200 is ok, 403 and 404 are permanent, everything else
    (timeouts included) is retried. ``transient``: timeouts and 5xx are
    retried, every other non-200 status is permanent.
    """
    under_any = F.when(status == 200, "ok").when(status.isin(403, 404), "permanent").otherwise("retryable")
    under_transient = (
        F.when(status == 200, "ok").when(status.isNull() | (status >= 500), "retryable").otherwise("permanent")
    )
    return F.when(policy == "transient", under_transient).otherwise(under_any)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each distinct attempt labelled under both retry policies."""
    return distinct_attempts(responses).select(
        "url",
        "attempt",
        "status",
        label_attempt(F.col("status"), F.lit("any")).alias("under_any"),
        label_attempt(F.col("status"), F.lit("transient")).alias("under_transient"),
    )


def host_policies(sites: DataFrame) -> DataFrame:
    """``host, profile, policy, min_gap_s`` per site: its rule preset, its retry policy (null means
    ``any`` for profile a and ``transient`` otherwise) and its request gap."""
    policy = F.coalesce(F.col("retry_on"), F.when(F.col("profile") == "a", "any").otherwise("transient"))
    settings = F.struct(
        "profile", policy.alias("policy"), F.coalesce("min_gap_s", F.lit(DEFAULT_MIN_GAP_S)).alias("min_gap_s")
    )
    # One row per host (the site with the smallest id), so that a host named by
    # two sites cannot duplicate the log rows joined to it.
    return (
        sites.groupBy("host")
        .agg(F.min_by(settings, "site_id").alias("s"))
        .select("host", "s.profile", "s.policy", "s.min_gap_s")
    )


def with_host(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds ``host`` and the host's site settings; unknown hosts get the defaults."""
    hosted = df.withColumn("host", host_of("url"))
    return hosted.join(host_policies(sites), "host", "left").withColumn(
        "profile", F.coalesce("profile", F.lit("a"))
    ).withColumn(
        "policy", F.coalesce("policy", F.lit("any"))
    ).withColumn("min_gap_s", F.coalesce("min_gap_s", F.lit(DEFAULT_MIN_GAP_S)))


def resolve_attempts(responses: DataFrame, sites: DataFrame, retries: int = RETRY_BUDGET) -> DataFrame:
    """One outcome per URL from its counted attempts (1 .. retries + 1).

    The first counted attempt that is not retryable decides ('ok' or
    'permanent'); otherwise the URL is 'exhausted' when its last allowed
    attempt is logged, else 'retry'. Returns ``url, outcome, attempts_used,
    last_status``.
    """
    last_allowed = retries + 1
    attempts = with_host(distinct_attempts(responses), sites).select(
        "url", "attempt", "status", label_attempt(F.col("status"), F.col("policy")).alias("label")
    )
    counted = F.col("attempt") <= last_allowed
    deciding = F.when(counted & (F.col("label") != "retryable"), F.col("attempt"))
    return (
        attempts.groupBy("url")
        .agg(
            F.min_by(F.struct("attempt", "status", "label"), deciding).alias("d"),
            F.max_by(F.struct("attempt", "status"), F.when(counted, F.col("attempt"))).alias("last"),
            F.max(F.when(counted, F.col("attempt"))).alias("_highest"),
        )
        .select(
            "url",
            F.coalesce(
                F.col("d.label"), F.when(F.col("_highest") >= last_allowed, "exhausted").otherwise("retry")
            ).alias("outcome"),
            F.coalesce(F.col("d.attempt"), F.col("last.attempt")).cast("int").alias("attempts_used"),
            F.when(F.col("d").isNotNull(), F.col("d.status")).otherwise(F.col("last.status")).alias("last_status"),
        )
    )


def responses_to_pages(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The deciding 200 response of every 'ok' URL as a page row.

    The body is always read as UTF-8; invalid byte sequences become U+FFFD. Bodies of other responses, such
    as error pages, are left behind by the scan. Returns ``url, attempt, html, fetched_at``.
    """
    winners = outcomes.where(F.col("outcome") == "ok").select("url", F.col("attempts_used").alias("attempt"))
    bodies = distinct_attempts(responses.where(F.col("status") == 200), with_body=True)
    return bodies.join(winners, ["url", "attempt"], "left_semi").select(
        "url",
        "attempt",
        F.coalesce(F.make_valid_utf8(F.col("body").cast("string")), F.lit("")).alias("html"),
        F.col("requested_at").alias("fetched_at"),
    )


def audit_request_gaps(responses: DataFrame, sites: DataFrame, retry_gap_s: float = RETRY_GAP_S) -> DataFrame:
    """Flag requests that came too soon after the host's previous request, or
    retries too soon after the URL's previous attempt."""
    attempts = with_host(distinct_attempts(responses), sites).withColumn("_us", F.unix_micros("requested_at"))
    by_url = Window.partitionBy("url").orderBy("attempt")
    gaps = previous_within(attempts, ["host"], ["requested_at", "url", "attempt"], "_us", "_prev_host_us")
    gaps = gaps.select(
        "url",
        "attempt",
        "requested_at",
        "min_gap_s",
        ((F.col("_us") - F.col("_prev_host_us")) / 1e6).alias("host_gap_s"),
        ((F.col("_us") - F.lag("_us").over(by_url)) / 1e6).alias("retry_gap_s"),
    )
    return flag_gaps(gaps, retry_gap_s)


def flag_gaps(gaps: DataFrame, retry_gap_s: float = RETRY_GAP_S) -> DataFrame:
    """``gaps`` with flags for those below the host's minimum or the time that a retry must wait."""
    return gaps.select(
        "url",
        "attempt",
        "requested_at",
        "host_gap_s",
        "retry_gap_s",
        F.coalesce(F.col("host_gap_s") < F.col("min_gap_s"), F.lit(False)).alias("too_close_host"),
        F.coalesce(F.col("retry_gap_s") < F.lit(retry_gap_s), F.lit(False)).alias("too_close_retry"),
    )


def request_gap_quantiles(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each host's gaps (rank error about n / accuracy)."""
    hosted = gaps.where(F.col("host_gap_s").isNotNull()).withColumn("host", host_of("url"))
    return hosted.groupBy("host").agg(
        F.count("*").alias("n"),
        F.percentile_approx("host_gap_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select("host", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def host_fetch_health(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host: requests, URLs by outcome, retries, timeouts, throttling and 5xx."""
    attempts = distinct_attempts(responses).withColumn("host", host_of("url"))
    per_url = attempts.groupBy("host", "url").agg(
        F.count("*").alias("requests"),
        F.max("attempt").alias("max_attempt"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
    )
    per_url = per_url.join(outcomes.select("url", "outcome"), "url", "left")
    counts = [F.count_if(F.col("outcome") == o).alias(f"{o}_urls") for o in ("ok", "permanent", "exhausted", "retry")]
    return per_url.groupBy("host").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("urls"),
        *counts,
        F.count_if(F.col("max_attempt") > 1).alias("retried_urls"),
        F.sum("timeouts").alias("timeouts"),
        F.sum("throttled").alias("throttled"),
        F.sum("server_errors").alias("server_errors"),
    )


def space_requests(pending: DataFrame, sites: DataFrame, start: Column) -> DataFrame:
    """A not-before time for every pending URL so that requests to one host are
    the site's minimum gap apart ('listing' URLs first, then code-point order)."""
    hosted = with_host(pending, sites)
    order = [F.when(F.col("kind") == "listing", 0).otherwise(1), F.col("url"), F.col("site_id")]
    slotted = rank_within(hosted, ["host"], order, name="slot")
    offset_us = F.round((F.col("slot") - 1) * F.col("min_gap_s") * 1e6).cast("bigint")
    return slotted.select(
        "site_id",
        "url",
        "host",
        F.col("slot").cast("int").alias("slot"),
        F.timestamp_micros(F.unix_micros(start) + offset_us).alias("not_before"),
    )
