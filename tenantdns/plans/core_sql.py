"""Reference SQL (DuckDB dialect) for the normalizer's stage queries.

Each ``*_SQL`` constant is one statement over views named after the tables
(``dns_queries``, ``dns_log_lines``, ``origin_identities``, ``tenant_routes``,
``excluded_orgs``, ``origin_candidates``, ``origin_types``). The tests run them
in DuckDB and compare the rows with the Spark queries of ``core.py``; they state
the same rules in a second, independent form.
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# --- shared expressions -----------------------------------------------------------

CLEAN_QNAME = (
    "regexp_extract(rtrim(regexp_replace(regexp_replace({q}, '\\.$', ''), "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ','), '[^,]*$')"
)
BLOCKED = (
    "CAST(coalesce({h} IN ('blocked','botnet','domaintagging','malware','nxdomain','phish','refused','security') "
    "OR ({h} IN ('url-proxy','url-proxy-https') AND list_contains({c}, 151)), false) AS INTEGER)"
)
TIME_12H = "strftime(timezone('UTC', {t}), '%Y-%m-%dT%I:%M:%S')"
TIME_24H = "strftime(timezone('UTC', {t}), '%Y-%m-%dT%H:%M:%S')"
ORG_KEY = "coalesce(CASE WHEN regexp_matches({o}, '^[+-]?[0-9]+$') THEN TRY_CAST({o} AS INTEGER) END, 0)"
INT64 = "TRY_CAST(nullif(regexp_extract({s}, '^[ \\t\\n\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\f\\r]*$', 1), '') AS BIGINT)"
HEX_BITS = (
    "CASE WHEN regexp_matches({m}, '^[0-9a-fA-F]+$') THEN "
    "CAST(list_filter(range(0, 4 * length({m})), lambda i: "
    "(((instr('0123456789abcdef', lower(substr({m}, length({m}) - (i // 4), 1))) - 1) >> (i % 4)) & 1) = 1) "
    "AS INTEGER[]) END"
)
DROP_TOP_TWO = "list_filter({b}, lambda i: i < list_max({b}) - 1)"
TAI64N = (
    "CASE WHEN regexp_matches(substr({t}, 10, 8), '^([0-7][0-9a-fA-F]{{7}}|[0-9a-fA-F]{{1,7}})$') "
    "THEN to_timestamp(CAST(('0x' || substr({t}, 10, 8)) AS BIGINT)) END"
)
LABEL = "coalesce(originTypeId, 'null') || '|' || coalesce(label, 'null')"


def mask_bits(m: str, drop_top_bits: bool = True) -> str:
    bits = HEX_BITS.format(m=m)
    return DROP_TOP_TWO.format(b=bits) if drop_top_bits else bits


# --- shared CTEs ------------------------------------------------------------------

TEXT_FIELDS = """text_fields AS (
  SELECT value, list_transform(
      string_split(array_to_string(list_transform(string_split(value, '"'),
          lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ' ', chr(1)) ELSE s END), ''), ' '),
      lambda f: nullif(replace(f, chr(1), ' '), '')) AS f
  FROM dns_log_lines)"""

TEXT_LOGS = f"""text_logs AS (
  SELECT f[1] AS timestamp, f[6] AS handling, {INT64.format(s='f[7]')} AS origin_id, f[9] AS qname, f[14] AS categories
  FROM text_fields)"""

COLLAPSED = """collapsed AS (
  SELECT handling, categories, qname, origin_id, max(timestamp) AS timestamp, count(qname) AS qname_count
  FROM dns_queries GROUP BY handling, categories, qname, origin_id)"""

TEXT_COLLAPSED = """collapsed AS (
  SELECT handling, categories, qname, origin_id, max(timestamp) AS timestamp, count(qname) AS qname_count
  FROM text_logs GROUP BY handling, categories, qname, origin_id)"""

ENROLLED = """enrolled AS (
  SELECT i.orgId, i.originTypeId, i.originId, i.label
  FROM origin_identities i JOIN tenant_routes t ON i.orgId = t.orgId)"""

ENROLLED_DEDUPED = """enrolled AS (
  SELECT i.orgId, i.originTypeId, i.originId, i.label
  FROM origin_identities i WHERE i.orgId IN (SELECT orgId FROM tenant_routes WHERE orgId IS NOT NULL))"""

ATTRIBUTED = f"""attributed AS (
  SELECT c.timestamp, c.handling, c.categories, c.qname, e.orgId, e.originTypeId, e.originId, e.label, c.qname_count
  FROM collapsed c JOIN enrolled e ON c.origin_id = {INT64.format(s='e.originId')})"""

PREPARED = f"""prepared AS (
  SELECT *, {ORG_KEY.format(o='orgId')} AS org_key,
    CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
         WHEN qname IS NULL THEN 'null_qname'
         WHEN categories IS NULL AND handling IN ('url-proxy', 'url-proxy-https') THEN 'bad_categories' END
      AS reject_reason,
    timestamp AS event_time, categories AS cats
  FROM attributed)"""


def text_prepared(drop_top_bits: bool = True) -> str:
    return f"""prepared AS (
  SELECT *, {ORG_KEY.format(o='orgId')} AS org_key,
    CASE WHEN NOT coalesce(regexp_matches(categories, '^[0-9a-fA-F]+$'), false) THEN 'bad_categories'
         WHEN {TAI64N.format(t='timestamp')} IS NULL THEN 'bad_timestamp'
         WHEN qname IS NULL THEN 'null_qname' END AS reject_reason,
    {TAI64N.format(t='timestamp')} AS event_time,
    {mask_bits('categories', drop_top_bits)} AS cats
  FROM attributed)"""


def normalized(time_fmt: str = TIME_12H, label: str = LABEL) -> str:
    return f"""normalized AS (
  SELECT org_key, {time_fmt.format(t='event_time')} AS timeStamp, {label} AS label,
    CAST(qname_count AS INTEGER) AS "in", CAST(qname_count AS INTEGER) AS out, CAST(qname_count AS INTEGER) AS sum,
    {CLEAN_QNAME.format(q='qname')} AS qname, 53 AS port, {BLOCKED.format(h='handling', c='cats')} AS blocked
  FROM prepared WHERE reject_reason IS NULL)"""


NORMALIZED = normalized()

LINES = """lines AS (
  SELECT org_key, timeStamp || ',' || label || ',' || "in" || ',' || out || ',' || sum || ',' || qname || ','
    || port || ',' || blocked AS line, "in"
  FROM normalized)"""

DIRECTORY = """positioned AS (SELECT *, row_number() OVER () AS pos FROM tenant_routes),
directory AS (
  SELECT org_key, tenant, device FROM (
    SELECT CAST(orgId AS INTEGER) AS org_key, tenantId AS tenant, deviceId AS device,
      row_number() OVER (PARTITION BY CAST(orgId AS INTEGER) ORDER BY pos) AS rn
    FROM positioned) WHERE rn = 1)"""

ROUTED = """routed AS (
  SELECT r.org_key, coalesce(d.tenant, 'unknown') AS tenant, coalesce(d.device, CAST(r.org_key AS VARCHAR)) AS device,
    r.line, r.reject_reason, r."in"
  FROM (SELECT org_key, line, NULL AS reject_reason, "in" FROM lines
        UNION ALL SELECT org_key, NULL, reject_reason, NULL FROM prepared WHERE reject_reason IS NOT NULL) r
  LEFT JOIN directory d ON r.org_key = d.org_key)"""

UTF16_UNITS = "(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

MEASURES = f"""measures AS (
  SELECT org_key, tenant, device,
    count(*) FILTER (WHERE reject_reason IS NOT NULL) AS failed_events,
    coalesce(sum("in") FILTER (WHERE reject_reason IS NULL), 0) AS processed_events,
    count(*) FILTER (WHERE reject_reason IS NULL) AS processed_agg_events,
    coalesce(sum({UTF16_UNITS.format(s='line')}) FILTER (WHERE reject_reason IS NULL), 0) AS units
  FROM routed GROUP BY org_key, tenant, device),
sized AS (
  SELECT *, CASE WHEN processed_agg_events > 0
      THEN 2 * (units + processed_agg_events - ceil(processed_agg_events / 1000000.0)) ELSE 0 END AS size_bytes
  FROM measures)"""

PARQUET_CHAIN = [COLLAPSED, ENROLLED, ATTRIBUTED, PREPARED]
TEXT_CHAIN = [TEXT_FIELDS, TEXT_LOGS, TEXT_COLLAPSED, ENROLLED, ATTRIBUTED, text_prepared()]

# --- statements -------------------------------------------------------------------

SCAN_LOGS_PARQUET_SQL = "SELECT timestamp, handling, categories, qname, origin_id FROM dns_queries"
SCAN_LOGS_TEXT_SQL = _with(TEXT_FIELDS, TEXT_LOGS) + "SELECT timestamp, handling, origin_id, qname, categories FROM text_logs"
SCAN_IDENTITIES_SQL = "SELECT orgId, originId, label, originTypeId FROM origin_identities"
SCAN_EXCLUSIONS_SQL = "SELECT org_id FROM excluded_orgs"
CLEAN_DOMAINS_SQL = f"SELECT qname, {CLEAN_QNAME.format(q='qname')} AS clean_qname FROM dns_queries"
DECODE_CATEGORIES_SQL = _with(TEXT_FIELDS) + f"SELECT f[14] AS mask, {mask_bits('f[14]')} AS categories FROM text_fields"
DECODE_CATEGORIES_FULL_SQL = _with(TEXT_FIELDS) + f"SELECT f[14] AS mask, {mask_bits('f[14]', False)} AS categories FROM text_fields"
DECODE_TAI64N_SQL = _with(TEXT_FIELDS) + f"SELECT f[1] AS label, {TAI64N.format(t='f[1]')} AS event_time FROM text_fields"
FORMAT_EVENT_TIME_SQL = f"SELECT timestamp, {TIME_12H.format(t='timestamp')} AS time_text FROM dns_queries"
FORMAT_EVENT_TIME_24H_SQL = f"SELECT timestamp, {TIME_24H.format(t='timestamp')} AS time_text FROM dns_queries"
FLAG_BLOCKED_SQL = (f"SELECT timestamp, origin_id, qname, handling, categories, "
                    f"{BLOCKED.format(h='handling', c='categories')} AS blocked FROM dns_queries")
FLAG_BLOCKED_TEXT_SQL = _with(TEXT_FIELDS) + (
    f"SELECT handling, cats AS categories, {BLOCKED.format(h='handling', c='cats')} AS blocked "
    f"FROM (SELECT f[6] AS handling, {mask_bits('f[14]')} AS cats FROM text_fields)")
LABEL_IDENTITIES_SQL = f"SELECT orgId, originId, label, originTypeId, {LABEL} AS identity_label FROM origin_identities"
LABEL_IDENTITIES_ORIGIN_ID_SQL = (
    "SELECT orgId, originId, label, originTypeId, coalesce(originId, 'null') AS identity_label FROM origin_identities")
ENROLLED_IDENTITIES_SQL = _with(ENROLLED) + "SELECT * FROM enrolled"
ENROLLED_IDENTITIES_DEDUPED_SQL = _with(ENROLLED_DEDUPED) + "SELECT * FROM enrolled"
EXCLUDE_ORGS_SQL = """SELECT DISTINCT orgId, originId, label, originTypeId FROM origin_identities
WHERE orgId IS NULL OR orgId NOT IN (SELECT org_id FROM excluded_orgs WHERE org_id IS NOT NULL)"""
TENANT_DIRECTORY_SQL = _with(DIRECTORY) + "SELECT org_key, tenant, device FROM directory"
COLLAPSE_EVENTS_SQL = _with(COLLAPSED) + "SELECT * FROM collapsed"
COLLAPSE_TEXT_EVENTS_SQL = _with(TEXT_FIELDS, TEXT_LOGS, TEXT_COLLAPSED) + "SELECT * FROM collapsed"
ATTRIBUTE_EVENTS_SQL = _with(COLLAPSED, ENROLLED, ATTRIBUTED) + "SELECT * FROM attributed"
ATTRIBUTE_TEXT_EVENTS_SQL = _with(*TEXT_CHAIN[:-1]) + "SELECT * FROM attributed"
NORMALIZE_EVENTS_SQL = _with(*PARQUET_CHAIN, NORMALIZED) + "SELECT * FROM normalized"
NORMALIZE_TEXT_EVENTS_SQL = _with(*TEXT_CHAIN, NORMALIZED) + "SELECT * FROM normalized"
_REJECT_COLUMNS = ("org_key, reject_reason, timestamp, handling, categories, qname, orgId, originTypeId, originId, "
                   "label, qname_count")
SPLIT_REJECTS_SQL = _with(*PARQUET_CHAIN) + f"SELECT {_REJECT_COLUMNS} FROM prepared WHERE reject_reason IS NOT NULL"
SPLIT_TEXT_REJECTS_SQL = _with(*TEXT_CHAIN) + f"SELECT {_REJECT_COLUMNS} FROM prepared WHERE reject_reason IS NOT NULL"
RENDER_LINES_SQL = _with(*PARQUET_CHAIN, NORMALIZED, LINES) + "SELECT org_key, line FROM lines"
ROUTE_TO_TENANT_SQL = (_with(*PARQUET_CHAIN, NORMALIZED, LINES, DIRECTORY, ROUTED)
                       + "SELECT org_key, tenant, device, line, reject_reason FROM routed")
_MEASURED = _with(*PARQUET_CHAIN, NORMALIZED, LINES, DIRECTORY, ROUTED, MEASURES)
TENANT_EVENT_COUNTS_SQL = _MEASURED + (
    "SELECT org_key, tenant, device, failed_events, processed_events, processed_agg_events FROM sized")
TENANT_OUTPUT_SIZE_SQL = _MEASURED + (
    "SELECT org_key, tenant, device, CAST(size_bytes AS BIGINT) AS size_bytes, "
    "CAST(size_bytes AS BIGINT) // 1048576 AS size_mb FROM sized")
_PRIORITY = "[36, 34, 9, 11, 7, 5, 19, 24, 3, 15, 28, 30, 21, 13, 32, 1, 17, 22, 26]"
RESOLVE_ORIGIN_SQL = f"""SELECT record_id,
  CASE WHEN bool_or(r IS NULL) THEN NULL ELSE arg_min_null(origin_id, (r, pos)) END AS origin_id,
  CASE WHEN bool_or(r IS NULL) THEN 'unknown_type' END AS reason
FROM (SELECT record_id, pos, origin_id, nullif(list_position({_PRIORITY}, type_id), 0) AS r FROM origin_candidates)
GROUP BY record_id"""
RESOLVE_ORIGIN_BY_TABLE_SQL = """SELECT record_id,
  CASE WHEN bool_or(r IS NULL) THEN NULL ELSE arg_min_null(origin_id, (r, pos)) END AS origin_id,
  CASE WHEN bool_or(r IS NULL) THEN 'unknown_type' END AS reason
FROM (SELECT c.record_id, c.pos, c.origin_id, t.granularity AS r
      FROM origin_candidates c LEFT JOIN origin_types t ON c.type_id = t.type_id)
GROUP BY record_id"""
IDENTITY_DOMAIN_ACTIVITY_SQL = _with(*PARQUET_CHAIN) + (
    f"SELECT orgId, originId, label, {CLEAN_QNAME.format(q='qname')} AS domain, qname_count AS queries, "
    f"timestamp AS last_seen, {BLOCKED.format(h='handling', c='categories')} AS blocked "
    f"FROM prepared WHERE reject_reason IS NULL")
UNENROLLED_IDENTITY_ORGS_SQL = """SELECT orgId, count(*) AS identity_rows, count(DISTINCT originId) AS origins
FROM origin_identities i WHERE NOT EXISTS (SELECT 1 FROM tenant_routes t WHERE t.orgId = i.orgId)
GROUP BY orgId"""
SHARED_ORIGIN_ORGS_SQL = """SELECT originId, count(DISTINCT orgId) AS orgs, list_sort(list(DISTINCT orgId)) AS org_ids
FROM origin_identities WHERE originId IS NOT NULL AND orgId IS NOT NULL
GROUP BY originId HAVING count(DISTINCT orgId) >= 2"""
REPEATED_TENANT_ORGS_SQL = _with(DIRECTORY) + """SELECT p.org_key, p.listings, p.routes, d.tenant, d.device
FROM (SELECT CAST(orgId AS INTEGER) AS org_key, count(*) AS listings,
        count(DISTINCT (tenantId, deviceId)) AS routes FROM tenant_routes GROUP BY 1) p
JOIN directory d ON p.org_key = d.org_key WHERE p.listings >= 2"""
