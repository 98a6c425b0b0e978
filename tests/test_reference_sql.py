"""Jobs whose result is fully relational, checked against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from crawlframe.plans import extraction, fetching, history

CASES = [
    ("price_changes", history.price_changes, history.PRICE_CHANGES_SQL),
    ("price_range_per_product", history.price_range_per_product, history.PRICE_RANGE_PER_PRODUCT_SQL),
    ("dedupe_records_latest", history.dedupe_records_latest, history.LATEST_RECORDS_SQL),
    ("order_records_by_url", history.order_records_by_url, history.RECORDS_BY_URL_RANK_SQL),
    ("classify_responses", fetching.classify_responses, fetching.CLASSIFY_RESPONSES_SQL),
    ("resolve_fetch_attempts", fetching.resolve_fetch_attempts, fetching.FETCH_OUTCOMES_SQL),
    ("host_fetch_health", fetching.host_fetch_health, fetching.HOST_FETCH_HEALTH_SQL),
    ("audit_request_gaps", fetching.audit_request_gaps, fetching.REQUEST_GAPS_SQL),
    ("canonicalize_urls", extraction.canonicalize_urls, extraction.CANONICAL_URLS_SQL),
    ("stamp_fetched_at", extraction.stamp_fetched_at, extraction.STAMPED_FETCH_TIMES_SQL),
    ("store_duplicate_conflicts", extraction.store_duplicate_conflicts, extraction.STORE_DUPLICATE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duckdb_result(sf_mid, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))
