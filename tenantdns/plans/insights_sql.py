"""Reference SQL (DuckDB dialect) for the report queries with exact results.

Statements run over views named after the tables, like those of ``core_sql``.
"""

import re

from tenantdns.plans.core_sql import (
    BLOCKED,
    CLEAN_QNAME,
    COLLAPSED,
    DIRECTORY,
    ENROLLED,
    INT64,
    LINES,
    MEASURES,
    ORG_KEY,
    PARQUET_CHAIN,
    ROUTED,
    TAI64N,
    TEXT_CHAIN,
    TEXT_FIELDS,
    NORMALIZED,
    _with,
    mask_bits,
)

GOOD = f"""good AS (
  SELECT coalesce(d.tenant, 'unknown') AS tenant, coalesce(d.device, CAST(p.org_key AS VARCHAR)) AS device,
    p.org_key, {CLEAN_QNAME.format(q='p.qname')} AS qname, CAST(p.qname_count AS INTEGER) AS "in",
    {BLOCKED.format(h='p.handling', c='p.cats')} AS blocked, p.categories
  FROM prepared p LEFT JOIN directory d ON p.org_key = d.org_key WHERE p.reject_reason IS NULL)"""

_GOOD_CHAIN = [*PARQUET_CHAIN, DIRECTORY, GOOD]
_ROUTED_CHAIN = [*PARQUET_CHAIN, NORMALIZED, LINES, DIRECTORY, ROUTED]
HOUR = "date_trunc('hour', timezone('UTC', {t}))"


def _renamed(cte: str, prefix: str) -> str:
    for name in ("collapsed", "attributed", "prepared"):
        cte = re.sub(rf"\b{name}\b", f"{prefix}{name}", cte)
    return cte


def _routed_rejects(prepared: str) -> str:
    return (f"SELECT coalesce(d.tenant, 'unknown') AS tenant, coalesce(d.device, CAST(p.org_key AS VARCHAR)) AS device, "
            f"p.reject_reason, p.qname_count FROM {prepared} p LEFT JOIN directory d ON p.org_key = d.org_key "
            f"WHERE p.reject_reason IS NOT NULL")


UNATTRIBUTED_ORIGINS_SQL = _with(COLLAPSED, ENROLLED) + f"""
, enrolled_keys AS (SELECT DISTINCT {INT64.format(s='originId')} AS k FROM enrolled),
known AS (SELECT DISTINCT {INT64.format(s='originId')} AS k FROM origin_identities),
per_origin AS (SELECT origin_id, count(*) AS query_rows, min(timestamp) AS first_seen, max(timestamp) AS last_seen
               FROM dns_queries WHERE origin_id IS NOT NULL GROUP BY origin_id),
per_collapsed AS (SELECT origin_id, count(*) AS collapsed_rows FROM collapsed WHERE origin_id IS NOT NULL GROUP BY 1)
SELECT p.origin_id, p.query_rows, c.collapsed_rows, p.first_seen, p.last_seen,
  EXISTS (SELECT 1 FROM known k WHERE k.k = p.origin_id) AS known_elsewhere
FROM per_origin p JOIN per_collapsed c USING (origin_id)
WHERE NOT EXISTS (SELECT 1 FROM enrolled_keys e WHERE e.k = p.origin_id)"""

INACTIVE_TENANT_ORGS_SQL = _with(*PARQUET_CHAIN, DIRECTORY) + f"""
SELECT d.org_key, d.tenant, d.device, coalesce(e.n, 0) AS identities FROM directory d
LEFT JOIN (SELECT {ORG_KEY.format(o='orgId')} AS k, count(*) AS n FROM enrolled GROUP BY 1) e ON e.k = d.org_key
WHERE NOT EXISTS (SELECT 1 FROM attributed a WHERE {ORG_KEY.format(o='a.orgId')} = d.org_key)"""

REJECT_REASON_SUMMARY_SQL = _with(
    *PARQUET_CHAIN, *[_renamed(c, "t_") for c in TEXT_CHAIN if c != ENROLLED], DIRECTORY) + f"""
SELECT source, tenant, device, reject_reason, count(*) AS "rows", sum(qname_count) AS events FROM (
  SELECT 'parquet' AS source, * FROM ({_routed_rejects('prepared')})
  UNION ALL SELECT 'text' AS source, * FROM ({_routed_rejects('t_prepared')}))
GROUP BY ALL"""

TOP_BLOCKED_DOMAINS_PER_TENANT_SQL = _with(*_GOOD_CHAIN) + """
SELECT tenant, CAST(rank AS INTEGER) AS rank, qname, events FROM (
  SELECT tenant, qname, sum("in") AS events,
    row_number() OVER (PARTITION BY tenant ORDER BY sum("in") DESC, qname ASC) AS rank
  FROM good WHERE blocked = 1 GROUP BY tenant, qname) WHERE rank <= 10"""

CATEGORY_EVENT_COUNTS_SQL = _with(*_GOOD_CHAIN) + """
SELECT tenant, category, count(*) AS "rows", sum("in") AS events FROM (
  SELECT tenant, "in", unnest(list_distinct(categories)) AS category FROM good)
WHERE category IS NOT NULL GROUP BY tenant, category"""

VERDICT_MIX_PER_ORG_SQL = _with(*PARQUET_CHAIN) + f"""
SELECT {ORG_KEY.format(o='orgId')} AS org_key, handling, count(*) AS collapsed_rows, sum(qname_count) AS events,
  coalesce(sum(qname_count) FILTER (WHERE {BLOCKED.format(h='handling', c='categories')} = 1), 0) AS blocked_events
FROM attributed GROUP BY 1, 2"""

HOURLY_TENANT_VOLUME_SQL = _with(ENROLLED, DIRECTORY) + f"""
SELECT coalesce(d.tenant, 'unknown') AS tenant, {HOUR.format(t='q.timestamp')} AS hour, count(*) AS queries,
  sum({BLOCKED.format(h='q.handling', c='q.categories')}) AS blocked
FROM dns_queries q JOIN enrolled e ON q.origin_id = {INT64.format(s='e.originId')}
LEFT JOIN directory d ON d.org_key = {ORG_KEY.format(o='e.orgId')}
WHERE q.timestamp IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_OUTPUT_LINES_SQL = _with(*_ROUTED_CHAIN) + """
SELECT tenant, device, line, count(*) AS copies, count(DISTINCT org_key) AS orgs
FROM routed WHERE reject_reason IS NULL GROUP BY tenant, device, line HAVING count(*) >= 2"""

DOMAIN_SUFFIX_ROLLUP_SQL = _with(*_GOOD_CHAIN) + """
SELECT tenant, suffix, count(*) AS "rows", sum("in") AS events,
  sum(CASE WHEN blocked = 1 THEN "in" ELSE 0 END) AS blocked_events
FROM (SELECT tenant, "in", blocked, unnest(list_distinct(list_transform(
        range(1, len(string_split(qname, '.')) + 1),
        lambda i: array_to_string(string_split(qname, '.')[i:], '.')))) AS suffix FROM good)
GROUP BY tenant, suffix"""

ORIGIN_VOLUME_ANOMALIES_SQL = f"""WITH hourly AS (
  SELECT origin_id, {HOUR.format(t='timestamp')} AS hour, count(*) AS queries FROM dns_queries
  WHERE origin_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
stats AS (SELECT origin_id, avg(queries) AS mean, stddev_pop(queries) AS sd FROM hourly GROUP BY 1)
SELECT h.origin_id, h.hour, h.queries, s.mean, s.sd AS stddev FROM hourly h JOIN stats s USING (origin_id)
WHERE s.sd > 0 AND h.queries > s.mean + 3 * s.sd"""

SHARED_ORIGIN_COMPONENTS_SQL = """WITH RECURSIVE pairs AS (
  SELECT DISTINCT originId, orgId FROM origin_identities WHERE originId IS NOT NULL AND orgId IS NOT NULL),
edges AS (SELECT DISTINCT a.orgId AS src, b.orgId AS dst FROM pairs a JOIN pairs b USING (originId)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS orgId, min(dst) AS component FROM reach GROUP BY src),
orgs AS (SELECT DISTINCT orgId FROM origin_identities WHERE orgId IS NOT NULL)
SELECT o.orgId, coalesce(c.component, o.orgId) AS component,
  count(*) OVER (PARTITION BY coalesce(c.component, o.orgId)) AS size
FROM orgs o LEFT JOIN comp c USING (orgId)"""

TEXT_LINE_AUDIT_SQL = _with(TEXT_FIELDS) + f"""
SELECT value, n_fields, n_fields < 14 AS short, bad_time, bad_mask, bad_origin,
  NOT (n_fields < 14 OR bad_time OR bad_mask OR bad_origin) AS ok
FROM (SELECT value, CAST(len(f) AS INTEGER) AS n_fields, {TAI64N.format(t='f[1]')} IS NULL AS bad_time,
        {mask_bits('f[14]')} IS NULL AS bad_mask, {INT64.format(s='f[7]')} IS NULL AS bad_origin
      FROM text_fields)"""

TEXT_TO_PARQUET_LOGS_SQL = _with(TEXT_FIELDS) + f"""
SELECT {TAI64N.format(t='f[1]')} AS timestamp, f[6] AS handling, {mask_bits('f[14]', False)} AS categories,
  f[9] AS qname, {INT64.format(s='f[7]')} AS origin_id FROM text_fields"""

NORMALIZE_RECONCILIATION_SQL = _with(*_ROUTED_CHAIN) + """
SELECT tenant, device, count(*) AS attributed, count(line) AS good, count(reject_reason) AS rejected,
  count(line) AS lines_read, count(reject_reason) AS rejects_read, true AS ok
FROM routed GROUP BY tenant, device"""

_MEASURE_NAMES = (("failed_events", "failed.events.count"), ("processed_events", "processed.events.count"),
                  ("processed_agg_events", "processed.agg_events.count"),
                  ("CAST(size_bytes AS BIGINT) // 1048576", "processed.events.sizeMB"))
_POINTS = " UNION ALL ".join(
    f"SELECT org_key, 'dns.{name}' AS name, CAST({col} AS DOUBLE) AS value, tenant, device FROM sized"
    for col, name in _MEASURE_NAMES)

METRIC_POINTS_SQL = _with(*_ROUTED_CHAIN, MEASURES) + f"""
SELECT org_key, name, value, tenant, device,
  MAP {{'cluster': 'default', 'source': 'tenantdns', 'tenant_id': tenant, 'device_id': device,
       'service': 'normalizer'}} AS tags
FROM ({_POINTS})"""

TENANT_METRICS_UPSERT_SQL = _with(*_ROUTED_CHAIN, MEASURES) + f"""
SELECT TIMESTAMPTZ '2026-11-09 06:30:00+00' AS run_time, org_key, name, value, tenant, device FROM ({_POINTS})"""

WRITE_REJECTS_SQL = _with(*PARQUET_CHAIN, DIRECTORY) + """
SELECT coalesce(d.tenant, 'unknown') || '_failed' AS tenant, coalesce(d.device, CAST(p.org_key AS VARCHAR)) AS device,
  '2026-11-09' AS run_date, p.reject_reason, p.timestamp, p.handling, p.qname, p.orgId, p.originId, p.qname_count
FROM prepared p LEFT JOIN directory d ON p.org_key = d.org_key WHERE p.reject_reason IS NOT NULL"""

IDENTITY_BLOCKED_RATES_SQL = _with(*PARQUET_CHAIN) + f"""
SELECT orgId, originId, label, count(*) AS "rows", sum(qname_count) AS events,
  sum(qname_count * {BLOCKED.format(h='handling', c='cats')}) AS blocked_events,
  CASE WHEN sum(qname_count) > 0
       THEN sum(qname_count * {BLOCKED.format(h='handling', c='cats')}) / sum(qname_count) END AS blocked_share,
  count(DISTINCT {CLEAN_QNAME.format(q='qname')}) AS domains
FROM prepared WHERE reject_reason IS NULL GROUP BY orgId, originId, label"""

NEWLY_SEEN_DOMAINS_PER_DAY_SQL = _with(ENROLLED, DIRECTORY) + f"""
SELECT tenant, CAST(first_seen AS DATE) AS day, count(*) AS new_domains FROM (
  SELECT coalesce(d.tenant, 'unknown') AS tenant, {CLEAN_QNAME.format(q='q.qname')} AS domain,
    min(timezone('UTC', q.timestamp)) AS first_seen
  FROM dns_queries q JOIN enrolled e ON q.origin_id = {INT64.format(s='e.originId')}
  LEFT JOIN directory d ON d.org_key = {ORG_KEY.format(o='e.orgId')}
  WHERE q.timestamp IS NOT NULL AND q.qname IS NOT NULL
  GROUP BY 1, 2)
GROUP BY 1, 2"""
