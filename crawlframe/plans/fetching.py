"""Jobs over the fetcher's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import fetchlog
from crawlframe.sources.tables import tables


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged attempt labelled ok, permanent or retryable under both retry policies."""
    return fetchlog.classify_responses(tables(spark, data_dir).responses)


def resolve_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetch outcome per URL from its attempts, the retry budget and its site's policy."""
    t = tables(spark, data_dir)
    return fetchlog.resolve_attempts(t.responses, t.sites)


def responses_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each URL's winning 200 response as a page row, its body read as UTF-8."""
    t = tables(spark, data_dir)
    return fetchlog.responses_to_pages(t.responses, fetchlog.resolve_attempts(t.responses, t.sites))


def audit_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests too soon after the host's previous one, and retries too soon after the last attempt."""
    t = tables(spark, data_dir)
    return fetchlog.audit_request_gaps(t.responses, t.sites)


def approx_request_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the gaps between a host's requests."""
    t = tables(spark, data_dir)
    return fetchlog.request_gap_quantiles(fetchlog.audit_request_gaps(t.responses, t.sites))


def host_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: requests, outcomes, retries, timeouts, throttling and server errors."""
    t = tables(spark, data_dir)
    return fetchlog.host_fetch_health(t.responses, fetchlog.resolve_attempts(t.responses, t.sites))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the fetch-log jobs return; the tests compare the jobs with it.

_LABELLED_ATTEMPTS_SQL = """
attempts AS (
    SELECT DISTINCT ON (url, attempt) url, attempt, requested_at, status,
           lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host
    FROM responses
),
site_settings AS (
    SELECT lower(host) AS host,
           coalesce(retry_on, CASE WHEN profile = 'a' THEN 'any' ELSE 'transient' END) AS policy,
           coalesce(min_gap_s, 0.5) AS min_gap_s
    FROM sites
),
labelled AS (
    SELECT a.*, coalesce(s.policy, 'any') AS policy, coalesce(s.min_gap_s, 0.5) AS min_gap_s,
           CASE WHEN coalesce(s.policy, 'any') = 'transient' THEN
                CASE WHEN status = 200 THEN 'ok'
                     WHEN status IS NULL OR status >= 500 THEN 'retryable' ELSE 'permanent' END
           ELSE CASE WHEN status = 200 THEN 'ok'
                     WHEN status IN (403, 404) THEN 'permanent' ELSE 'retryable' END
           END AS label
    FROM attempts a LEFT JOIN site_settings s USING (host)
)"""

CLASSIFY_RESPONSES_SQL = """
SELECT DISTINCT ON (url, attempt) url, attempt, status,
       CASE WHEN status = 200 THEN 'ok' WHEN status IN (403, 404) THEN 'permanent'
            ELSE 'retryable' END AS under_any,
       CASE WHEN status = 200 THEN 'ok' WHEN status IS NULL OR status >= 500 THEN 'retryable'
            ELSE 'permanent' END AS under_transient
FROM responses
"""

FETCH_OUTCOMES_SQL = (
    "WITH"
    + _LABELLED_ATTEMPTS_SQL
    + """,
deciding AS (
    SELECT url, min(attempt) AS attempt FROM labelled
    WHERE attempt <= 2 AND label <> 'retryable' GROUP BY url
),
highest AS (
    SELECT url, max(attempt) FILTER (WHERE attempt <= 2) AS attempt FROM labelled GROUP BY url
)
SELECT h.url,
       coalesce(dl.label, CASE WHEN h.attempt >= 2 THEN 'exhausted' ELSE 'retry' END) AS outcome,
       coalesce(d.attempt, h.attempt) AS attempts_used,
       CASE WHEN d.attempt IS NOT NULL THEN dl.status ELSE hl.status END AS last_status
FROM highest h
LEFT JOIN deciding d USING (url)
LEFT JOIN labelled dl ON dl.url = h.url AND dl.attempt = d.attempt
LEFT JOIN labelled hl ON hl.url = h.url AND hl.attempt = h.attempt
"""
)

HOST_FETCH_HEALTH_SQL = (
    "WITH outcomes AS ("
    + FETCH_OUTCOMES_SQL
    + """),
attempts AS (
    SELECT DISTINCT ON (url, attempt) url, attempt, status,
           lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host
    FROM responses
),
per_url AS (
    SELECT host, url, count(*) AS requests, max(attempt) AS max_attempt,
           count(*) FILTER (WHERE status IS NULL) AS timeouts,
           count(*) FILTER (WHERE status = 429) AS throttled,
           count(*) FILTER (WHERE status >= 500) AS server_errors
    FROM attempts GROUP BY host, url
)
SELECT host, sum(requests)::BIGINT AS requests, count(*) AS urls,
       count(*) FILTER (WHERE o.outcome = 'ok') AS ok_urls,
       count(*) FILTER (WHERE o.outcome = 'permanent') AS permanent_urls,
       count(*) FILTER (WHERE o.outcome = 'exhausted') AS exhausted_urls,
       count(*) FILTER (WHERE o.outcome = 'retry') AS retry_urls,
       count(*) FILTER (WHERE max_attempt > 1) AS retried_urls,
       sum(timeouts)::BIGINT AS timeouts, sum(throttled)::BIGINT AS throttled,
       sum(server_errors)::BIGINT AS server_errors
FROM per_url LEFT JOIN outcomes o USING (url)
GROUP BY host
"""
)

REQUEST_GAPS_SQL = (
    "WITH"
    + _LABELLED_ATTEMPTS_SQL
    + """,
gaps AS (
    SELECT url, attempt, requested_at, min_gap_s,
           (epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
                PARTITION BY host ORDER BY requested_at, url, attempt)) / 1e6 AS host_gap_s,
           (epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
                PARTITION BY url ORDER BY attempt)) / 1e6 AS retry_gap_s
    FROM labelled
)
SELECT url, attempt, requested_at, host_gap_s, retry_gap_s,
       coalesce(host_gap_s < min_gap_s, false) AS too_close_host,
       coalesce(retry_gap_s < 1.0, false) AS too_close_retry
FROM gaps
"""
)
