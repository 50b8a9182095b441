"""Reference SQL (DuckDB dialect) for the queries of ``behaviour.py``, over views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

from tenantdns.plans.core_sql import BLOCKED, CLEAN_QNAME, DIRECTORY, ENROLLED, INT64, ORG_KEY, _with
from tenantdns.plans.insights_sql import HOUR

COMPARED_NAME = ("translate(regexp_replace(regexp_replace(" + CLEAN_QNAME + ", '[\\x00-\\x20.]+$', ''), '^[\\x00-\\x20]+', ''), "
                 f"'{ascii_uppercase}', '{ascii_lowercase}')")
EVENTS = f"""events AS (
  SELECT origin_id, timestamp AS seen, {COMPARED_NAME.format(q='qname')} AS domain, {BLOCKED.format(h='handling', c='categories')} AS blocked,
    coalesce(handling IN ('botnet', 'malware', 'phish'), false) AS malicious
  FROM dns_queries)"""

BLOCKED_FOLLOWUPS_SQL = _with(EVENTS) + """, triggers AS (
  SELECT origin_id, seen, min(domain) AS domain FROM events WHERE blocked = 1 AND domain != '' GROUP BY origin_id, seen)
SELECT t.domain AS blocked_domain, q.domain, count(*) AS followups, count(DISTINCT q.origin_id) AS origins
FROM events q ASOF JOIN triggers t ON q.origin_id = t.origin_id AND q.seen > t.seen
WHERE q.blocked = 0 AND q.domain != '' AND q.domain != t.domain AND q.seen <= t.seen + INTERVAL 60 SECOND
GROUP BY 1, 2"""

QUERY_SESSIONS_SQL = _with(EVENTS) + """, marked AS (
  SELECT *, coalesce(seen - lag(seen) OVER w >= INTERVAL 30 MINUTE, true) AS opens FROM events WHERE origin_id IS NOT NULL AND seen IS NOT NULL
  WINDOW w AS (PARTITION BY origin_id ORDER BY seen)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY origin_id ORDER BY seen) AS session FROM marked)
SELECT origin_id, min(seen) AS session_start, max(seen) AS session_end, count(*) AS queries,
  count(DISTINCT nullif(domain, '')) AS domains, sum(blocked) AS blocked
FROM numbered GROUP BY origin_id, session"""

TENANT_VOLUME_CUBE_SQL = _with(ENROLLED, DIRECTORY) + f""", routed AS (
  SELECT coalesce(d.tenant, 'unknown') AS tenant, q.handling, {HOUR.format(t='q.timestamp')} AS hour, q.origin_id,
    {BLOCKED.format(h='q.handling', c='q.categories')} AS blocked
  FROM dns_queries q JOIN enrolled e ON q.origin_id = {INT64.format(s='e.originId')}
  LEFT JOIN directory d ON d.org_key = {ORG_KEY.format(o='e.orgId')}
  WHERE q.timestamp IS NOT NULL)
SELECT tenant, handling, hour, grouping(tenant) = 1 AS all_tenants, grouping(handling) = 1 AS all_handlings, grouping(hour) = 1 AS all_hours,
  count(*) AS queries, sum(blocked) AS blocked, count(DISTINCT origin_id) AS origins
FROM routed GROUP BY CUBE (tenant, handling, hour) HAVING count(*) > 0"""

EXPOSURE_BEFORE_DETECTION_SQL = _with(EVENTS, ENROLLED) + f""", detected AS (
  SELECT domain, min(seen) AS detected_at FROM events WHERE malicious GROUP BY domain),
known AS (SELECT DISTINCT orgId, {INT64.format(s='originId')} AS origin_id FROM enrolled)
SELECT orgId, origin_id, domain, count(*) AS queries, min(seen) AS first_seen, max(seen) AS last_seen, detected_at
FROM events JOIN detected USING (domain) JOIN known USING (origin_id)
WHERE domain != '' AND blocked = 0 AND seen < detected_at GROUP BY orgId, origin_id, domain, detected_at"""
