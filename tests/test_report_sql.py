"""Report queries and job side outputs against their reference SQL in DuckDB."""

import pytest

from tenantdns.plans import insights, insights_sql as sql, jobs
from tests.conftest import assert_same_rows, dataset, duck_rows, spark_rows

PAIRS = {
    "unattributed_origins": (insights.unattributed_origins, sql.UNATTRIBUTED_ORIGINS_SQL),
    "inactive_tenant_orgs": (insights.inactive_tenant_orgs, sql.INACTIVE_TENANT_ORGS_SQL),
    "reject_reason_summary": (insights.reject_reason_summary, sql.REJECT_REASON_SUMMARY_SQL),
    "top_blocked_domains_per_tenant": (insights.top_blocked_domains_per_tenant, sql.TOP_BLOCKED_DOMAINS_PER_TENANT_SQL),
    "category_event_counts": (insights.category_event_counts, sql.CATEGORY_EVENT_COUNTS_SQL),
    "verdict_mix_per_org": (insights.verdict_mix_per_org, sql.VERDICT_MIX_PER_ORG_SQL),
    "hourly_tenant_volume": (insights.hourly_tenant_volume, sql.HOURLY_TENANT_VOLUME_SQL),
    "duplicate_output_lines": (insights.duplicate_output_lines, sql.DUPLICATE_OUTPUT_LINES_SQL),
    "domain_suffix_rollup": (insights.domain_suffix_rollup, sql.DOMAIN_SUFFIX_ROLLUP_SQL),
    "origin_volume_anomalies": (insights.origin_volume_anomalies, sql.ORIGIN_VOLUME_ANOMALIES_SQL),
    "shared_origin_components": (insights.shared_origin_components, sql.SHARED_ORIGIN_COMPONENTS_SQL),
    "text_line_audit": (insights.text_line_audit, sql.TEXT_LINE_AUDIT_SQL),
    "text_to_parquet_logs": (insights.text_to_parquet_logs, sql.TEXT_TO_PARQUET_LOGS_SQL),
    "normalize_reconciliation": (jobs.normalize_reconciliation, sql.NORMALIZE_RECONCILIATION_SQL),
    "metric_points": (jobs.metric_points, sql.METRIC_POINTS_SQL),
    "tenant_metrics_upsert": (jobs.tenant_metrics_upsert, sql.TENANT_METRICS_UPSERT_SQL),
    "write_rejects": (jobs.write_rejects, sql.WRITE_REJECTS_SQL),
    "identity_blocked_rates": (insights.identity_blocked_rates, sql.IDENTITY_BLOCKED_RATES_SQL),
    "newly_seen_domains_per_day": (insights.newly_seen_domains_per_day, sql.NEWLY_SEEN_DOMAINS_PER_DAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, folder):
    query, statement = PAIRS[name]
    path = dataset(folder)
    assert_same_rows(spark_rows(query(spark, path)), duck_rows(path, statement))
