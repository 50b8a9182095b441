"""Each stage query against its reference SQL, run in DuckDB over the same tables."""

import pytest

from tenantdns.plans import core
from tenantdns.plans import core_sql as sql
from tests.conftest import assert_same_rows, dataset, duck_rows, spark_rows

PAIRS = {
    "scan_logs_parquet": (core.scan_logs_parquet, sql.SCAN_LOGS_PARQUET_SQL),
    "scan_logs_text": (core.scan_logs_text, sql.SCAN_LOGS_TEXT_SQL),
    "scan_identities": (core.scan_identities, sql.SCAN_IDENTITIES_SQL),
    "scan_exclusions": (core.scan_exclusions, sql.SCAN_EXCLUSIONS_SQL),
    "clean_domains": (core.clean_domains, sql.CLEAN_DOMAINS_SQL),
    "decode_categories": (core.decode_categories, sql.DECODE_CATEGORIES_SQL),
    "decode_categories_full": (core.decode_categories_full, sql.DECODE_CATEGORIES_FULL_SQL),
    "decode_tai64n": (core.decode_tai64n_labels, sql.DECODE_TAI64N_SQL),
    "format_event_time": (core.format_event_time, sql.FORMAT_EVENT_TIME_SQL),
    "format_event_time_24h": (core.format_event_time_24h, sql.FORMAT_EVENT_TIME_24H_SQL),
    "flag_blocked": (core.flag_blocked, sql.FLAG_BLOCKED_SQL),
    "flag_blocked_text": (core.flag_blocked_text, sql.FLAG_BLOCKED_TEXT_SQL),
    "label_identities": (core.label_identities, sql.LABEL_IDENTITIES_SQL),
    "label_identities_origin_id": (core.label_identities_origin_id, sql.LABEL_IDENTITIES_ORIGIN_ID_SQL),
    "enrolled_identities": (core.enrolled_identities, sql.ENROLLED_IDENTITIES_SQL),
    "enrolled_identities_deduped": (core.enrolled_identities_deduped, sql.ENROLLED_IDENTITIES_DEDUPED_SQL),
    "exclude_orgs": (core.exclude_orgs, sql.EXCLUDE_ORGS_SQL),
    "tenant_directory": (core.tenant_directory, sql.TENANT_DIRECTORY_SQL),
    "repeated_tenant_orgs": (core.repeated_tenant_orgs, sql.REPEATED_TENANT_ORGS_SQL),
    "unenrolled_identity_orgs": (core.unenrolled_identity_orgs, sql.UNENROLLED_IDENTITY_ORGS_SQL),
    "shared_origin_orgs": (core.shared_origin_orgs, sql.SHARED_ORIGIN_ORGS_SQL),
    "collapse_events": (core.collapse_events, sql.COLLAPSE_EVENTS_SQL),
    "collapse_text_events": (core.collapse_text_events, sql.COLLAPSE_TEXT_EVENTS_SQL),
    "attribute_events": (core.attribute_events, sql.ATTRIBUTE_EVENTS_SQL),
    "attribute_text_events": (core.attribute_text_events, sql.ATTRIBUTE_TEXT_EVENTS_SQL),
    "normalize_events": (core.normalize_events, sql.NORMALIZE_EVENTS_SQL),
    "normalize_text_events": (core.normalize_text_events, sql.NORMALIZE_TEXT_EVENTS_SQL),
    "split_rejects": (core.split_rejects, sql.SPLIT_REJECTS_SQL),
    "split_text_rejects": (core.split_text_rejects, sql.SPLIT_TEXT_REJECTS_SQL),
    "render_lines": (core.render_lines, sql.RENDER_LINES_SQL),
    "route_to_tenant": (core.route_to_tenant, sql.ROUTE_TO_TENANT_SQL),
    "tenant_event_counts": (core.tenant_event_counts, sql.TENANT_EVENT_COUNTS_SQL),
    "tenant_output_size": (core.tenant_output_size, sql.TENANT_OUTPUT_SIZE_SQL),
    "resolve_origin": (core.resolve_origin, sql.RESOLVE_ORIGIN_SQL),
    "resolve_origin_by_table": (core.resolve_origin_by_table, sql.RESOLVE_ORIGIN_BY_TABLE_SQL),
    "identity_domain_activity": (core.identity_domain_activity, sql.IDENTITY_DOMAIN_ACTIVITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, folder):
    query, statement = PAIRS[name]
    path = dataset(folder)
    assert_same_rows(spark_rows(query(spark, path)), duck_rows(path, statement))
