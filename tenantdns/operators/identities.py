"""Identity and tenant directories: enrolment, exclusions and routing tables.

The directories are small next to the logs but grow with the customer base, so
no join here is forced to broadcast: Spark's adaptive execution switches a join to
a broadcast only after measuring the side at run time, and keeps a shuffle join
beyond its size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantdns.functions.keys import strict_org_key

ENROLLED_COLUMNS = ("orgId", "originTypeId", "originId", "label")


def enrolled_identities(identities: DataFrame, tenants: DataFrame, dedupe_tenants: bool = False) -> DataFrame:
    """Identities whose org has a tenant row, compared as exact strings.

    By default this is an inner join, so an org listed n times in the tenant
    directory yields each identity n times, which the established output format
    relies on (its lines and counts are multiplied downstream). ``dedupe_tenants=True`` keeps each identity
    row once, however often its org is listed.
    """
    how = "left_semi" if dedupe_tenants else "inner"
    joined = identities.join(tenants.select("orgId"), "orgId", how)
    return joined.select(*ENROLLED_COLUMNS)


def exclude_orgs(identities: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Identities of orgs not on the exclusion list, repeated rows reduced to one.

    Matching is on exact strings; NULL exclusion ids exclude nothing. With no
    exclusion list (None) the identities come back untouched, repeats kept.
    """
    if exclusions is None:
        return identities
    ids = exclusions.where(F.col("org_id").isNotNull()).select(F.col("org_id").alias("orgId"))
    return identities.join(ids, "orgId", "left_anti").select(*identities.columns).distinct()


def tenant_directory(tenants: DataFrame) -> DataFrame:
    """One ``(org_key, tenant, device)`` per integer org, its first listing winning.

    ``tenants`` must carry ``pos`` (see ``scan_tenants``). An orgId that is not a
    32-bit integer fails the query. ``min_by`` is aggregated partially per task,
    so an org listed many times costs one row per task in the shuffle.
    """
    keyed = tenants.select(
        strict_org_key(F.col("orgId")).alias("org_key"),
        F.struct(F.col("tenantId").alias("tenant"), F.col("deviceId").alias("device")).alias("route"),
        "pos",
    )
    first = keyed.groupBy("org_key").agg(F.min_by("route", "pos").alias("route"))
    return first.select("org_key", "route.tenant", "route.device")


def repeated_tenant_orgs(tenants: DataFrame) -> DataFrame:
    """Orgs listed two or more times: listings, distinct routes and the winning route."""
    keyed = tenants.select(
        strict_org_key(F.col("orgId")).alias("org_key"),
        F.struct(F.col("tenantId").alias("tenant"), F.col("deviceId").alias("device")).alias("route"),
        "pos",
    )
    agg = keyed.groupBy("org_key").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("route.tenant", "route.device").alias("routes"),
        F.min_by("route", "pos").alias("first"),
    )
    return agg.where(F.col("listings") >= 2).select(
        "org_key", "listings", "routes", F.col("first.tenant").alias("tenant"), F.col("first.device").alias("device"))


def unenrolled_identity_orgs(identities: DataFrame, tenants: DataFrame) -> DataFrame:
    """Orgs with identities but no tenant listing: identity rows and distinct origins."""
    missing = identities.join(tenants.select("orgId"), "orgId", "left_anti")
    return missing.groupBy("orgId").agg(
        F.count(F.lit(1)).alias("identity_rows"),
        F.count_distinct("originId").alias("origins"),
    )


def shared_origin_orgs(identities: DataFrame) -> DataFrame:
    """Origin ids listed under two or more orgs, with those orgs sorted."""
    pairs = identities.where(F.col("originId").isNotNull() & F.col("orgId").isNotNull()) \
        .select("originId", "orgId").distinct()
    agg = pairs.groupBy("originId").agg(
        F.count(F.lit(1)).alias("orgs"),
        F.sort_array(F.collect_list("orgId")).alias("org_ids"),
    )
    return agg.where(F.col("orgs") >= 2)
