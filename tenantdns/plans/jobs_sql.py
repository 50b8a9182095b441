"""Reference SQL (DuckDB dialect) for the lines the normalization jobs write.

Each statement gives the data lines of one job variant as ``tenant, device,
run_date, line`` for the packaged run date, from the same tables as the jobs.
"""

from tenantdns.plans.core_sql import (
    ATTRIBUTED,
    COLLAPSED,
    DIRECTORY,
    ENROLLED,
    ENROLLED_DEDUPED,
    LINES,
    PREPARED,
    ROUTED,
    TEXT_COLLAPSED,
    TEXT_FIELDS,
    TEXT_LOGS,
    TIME_24H,
    _with,
    normalized,
    text_prepared,
)

RUN_DATE = "2026-11-09"
_ORIGIN_LABEL = "coalesce(originId, 'null')"
_SELECT = f"SELECT tenant, device, '{RUN_DATE}' AS run_date, line FROM routed WHERE reject_reason IS NULL"

EXCLUDED_ENROLLED = """enrolled AS (
  SELECT i.orgId, i.originTypeId, i.originId, i.label
  FROM (SELECT DISTINCT orgId, originId, label, originTypeId FROM origin_identities
        WHERE orgId IS NULL OR orgId NOT IN (SELECT org_id FROM excluded_orgs WHERE org_id IS NOT NULL)) i
  JOIN tenant_routes t ON i.orgId = t.orgId)"""

NORMALIZE_PARQUET_JOB_SQL = _with(
    COLLAPSED, ENROLLED, ATTRIBUTED, PREPARED, normalized(), LINES, DIRECTORY, ROUTED) + _SELECT
NORMALIZE_TEXT_JOB_SQL = _with(
    TEXT_FIELDS, TEXT_LOGS, TEXT_COLLAPSED, ENROLLED, ATTRIBUTED, text_prepared(), normalized(), LINES, DIRECTORY,
    ROUTED) + _SELECT
NORMALIZE_PARQUET_ORIGIN_ID_JOB_SQL = _with(
    COLLAPSED, ENROLLED, ATTRIBUTED, PREPARED, normalized(label=_ORIGIN_LABEL), LINES, DIRECTORY, ROUTED) + _SELECT
NORMALIZE_TEXT_ORIGIN_ID_JOB_SQL = _with(
    TEXT_FIELDS, TEXT_LOGS, TEXT_COLLAPSED, ENROLLED, ATTRIBUTED, text_prepared(), normalized(label=_ORIGIN_LABEL),
    LINES, DIRECTORY, ROUTED) + _SELECT
NORMALIZE_WITH_EXCLUSIONS_JOB_SQL = _with(
    COLLAPSED, EXCLUDED_ENROLLED, ATTRIBUTED, PREPARED, normalized(), LINES, DIRECTORY, ROUTED) + _SELECT
NORMALIZE_TEXT_CORRECTED_JOB_SQL = _with(
    TEXT_FIELDS, TEXT_LOGS, TEXT_COLLAPSED, ENROLLED_DEDUPED, ATTRIBUTED, text_prepared(drop_top_bits=False),
    normalized(time_fmt=TIME_24H), LINES, DIRECTORY, ROUTED) + _SELECT
