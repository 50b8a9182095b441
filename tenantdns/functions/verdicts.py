"""The blocked-request rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolver verdicts that mean the request was blocked (exact, case-sensitive).
BLOCKING_VERDICTS = (
    "blocked",
    "botnet",
    "domaintagging",
    "malware",
    "nxdomain",
    "phish",
    "refused",
    "security",
)
# Proxied verdicts, blocked only when the content category below is present.
PROXY_VERDICTS = ("url-proxy", "url-proxy-https")
# Category id of proxy-worthy content.
PROXY_CATEGORY = 151


def blocked_flag(
    handling: Column,
    categories: Column,
    blocking=BLOCKING_VERDICTS,
    proxied=PROXY_VERDICTS,
    proxy_category: int = PROXY_CATEGORY,
) -> Column:
    """1 when a query was blocked, else 0; any NULL on the way gives 0."""
    rule = handling.isin(*blocking) | (
        handling.isin(*proxied) & F.array_contains(categories, proxy_category)
    )
    return F.coalesce(rule, F.lit(False)).cast("int")
