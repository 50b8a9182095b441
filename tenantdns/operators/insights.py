"""Reports over the normalizer's stages: coverage gaps, volumes, rankings and rollups.

Each report aggregates before it joins or ranks wherever the result allows, so
the wide log tables are shuffled once, partially aggregated, and the joins that
follow only see per-key summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from tenantdns.functions.domains import clean_domain
from tenantdns.functions.keys import org_key
from tenantdns.functions.times import hour_start
from tenantdns.functions.verdicts import blocked_flag
from tenantdns.operators.attribution import identity_keys


def _log_origin_key(logs: DataFrame) -> Column:
    from tenantdns.functions.keys import origin_key

    return origin_key(F.col("origin_id"), logs.schema["origin_id"].dataType)


def unattributed_origins(logs: DataFrame, enrolled: DataFrame, identities: DataFrame) -> DataFrame:
    """Logged origin ids that match no enrolled identity, with their volume and time span.

    One scan of the log feeds two aggregations: per collapse key (giving the
    collapsed-row count) and then per origin.
    """
    keyed = logs.where(F.col("origin_id").isNotNull()).select(
        _log_origin_key(logs).alias("origin_id"), "handling", "categories", "qname", "timestamp")
    per_key = keyed.groupBy("origin_id", "handling", "categories", "qname").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    per_origin = per_key.groupBy("origin_id").agg(
        F.sum("_rows").alias("query_rows"),
        F.count(F.lit(1)).alias("collapsed_rows"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )
    enrolled_keys = identity_keys(enrolled).select(F.col("_origin_key").alias("origin_id")).distinct()
    known = identity_keys(identities).select(F.col("_origin_key").alias("origin_id")).distinct() \
        .withColumn("known_elsewhere", F.lit(True))
    missing = per_origin.join(enrolled_keys, "origin_id", "left_anti").join(known, "origin_id", "left")
    return missing.select(
        F.col("origin_id").cast("bigint").alias("origin_id"), "query_rows", "collapsed_rows", "first_seen",
        "last_seen", F.coalesce(F.col("known_elsewhere"), F.lit(False)).alias("known_elsewhere"))


def inactive_tenant_orgs(directory: DataFrame, logs: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Directory orgs with no attributed rows, and how many enrolled identities they have.

    An org has attributed rows exactly when one of its enrolled origins appears
    in the log, so only the log's distinct origin ids are needed, not the
    collapsed rows.
    """
    seen = logs.where(F.col("origin_id").isNotNull()).select(_log_origin_key(logs).alias("_origin_key")).distinct()
    active = identity_keys(enrolled).join(seen, "_origin_key", "left_semi") \
        .select(org_key(F.col("orgId")).alias("org_key")).distinct()
    identities = enrolled.groupBy(org_key(F.col("orgId")).alias("org_key")).agg(F.count(F.lit(1)).alias("identities"))
    idle = directory.join(active, "org_key", "left_anti").join(identities, "org_key", "left")
    return idle.select("org_key", "tenant", "device", F.coalesce("identities", F.lit(0)).cast("bigint").alias("identities"))


def reject_reason_summary(routed_rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows and events per source format, tenant, device and reason."""
    parts = [df.select(F.lit(src).alias("source"), "tenant", "device", "reject_reason", "qname_count")
             for src, df in routed_rejects.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source", "tenant", "device", "reject_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qname_count").cast("bigint").alias("events"))


def top_blocked_domains(good: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` cleaned domains with the most blocked events.

    Events are summed per (tenant, domain) first; the rank filter becomes a
    window group limit, so every task keeps only its own top ``k`` per tenant
    before the final shuffle.
    """
    events = good.where(F.col("blocked") == 1).groupBy("tenant", "qname").agg(
        F.sum("in").cast("bigint").alias("events"))
    order = Window.partitionBy("tenant").orderBy(F.col("events").desc(), F.col("qname").asc())
    ranked = events.select("*", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("tenant", F.col("rank").cast("int"), "qname", "events")


def category_event_counts(good: DataFrame) -> DataFrame:
    """Good rows and events per tenant and content category (each id once per row)."""
    cats = good.select("tenant", "in", F.explode(F.array_distinct("categories")).alias("category"))
    return cats.where(F.col("category").isNotNull()).groupBy("tenant", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("in").cast("bigint").alias("events"))


def verdict_mix(attributed: DataFrame) -> DataFrame:
    """Attributed rows, events and blocked events per org and raw verdict."""
    flagged = attributed.select(
        org_key(F.col("orgId")).alias("org_key"), "handling", "qname_count",
        blocked_flag(F.col("handling"), F.col("categories")).alias("_blocked"))
    return flagged.groupBy("org_key", "handling").agg(
        F.count(F.lit(1)).alias("collapsed_rows"),
        F.sum("qname_count").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("_blocked") == 1, F.col("qname_count"))), F.lit(0)).cast("bigint")
        .alias("blocked_events"),
    )


def hourly_tenant_volume(logs: DataFrame, enrolled: DataFrame, directory: DataFrame) -> DataFrame:
    """Raw queries and blocked queries per tenant and UTC hour, before collapsing.

    The log is first reduced to counts per (origin, hour, blocked), so the join
    to identities sees one row per origin and hour instead of every query.
    """
    from tenantdns.operators.routing import route

    dtype = logs.schema["timestamp"].dataType
    per_hour = logs.where(F.col("timestamp").isNotNull() & F.col("origin_id").isNotNull()).select(
        _log_origin_key(logs).alias("_origin_key"),
        hour_start(F.col("timestamp"), dtype).alias("hour"),
        blocked_flag(F.col("handling"), F.col("categories")).alias("_blocked"),
    ).groupBy("_origin_key", "hour", "_blocked").agg(F.count(F.lit(1)).alias("_n"))
    ids = identity_keys(enrolled).select("_origin_key", org_key(F.col("orgId")).alias("org_key"))
    attributed = per_hour.join(ids, "_origin_key")
    routed = route(attributed.select("org_key", "hour", "_blocked", "_n"), directory)
    return routed.groupBy("tenant", "hour").agg(
        F.sum("_n").cast("bigint").alias("queries"),
        F.sum(F.col("_n") * F.col("_blocked")).cast("bigint").alias("blocked"))


def duplicate_output_lines(good: DataFrame) -> DataFrame:
    """Lines written two or more times for one tenant and device."""
    agg = good.groupBy("tenant", "device", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("org_key").alias("orgs"))
    return agg.where(F.col("copies") >= 2)


def domain_suffixes(q: Column) -> Column:
    """``q`` and every tail of ``q`` starting right after a dot, each once."""
    parts = F.split(q, r"\.", -1)
    n = F.size(parts)
    tails = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."))
    return F.array_distinct(tails)


def domain_suffix_rollup(good: DataFrame) -> DataFrame:
    """Good rows, events and blocked events per tenant and parent domain.

    Rows are summed per (tenant, domain) before suffixes are generated, so each
    distinct name is split once however many rows carry it.
    """
    per_name = good.groupBy("tenant", "qname").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("in").cast("bigint").alias("_events"),
        F.sum(F.when(F.col("blocked") == 1, F.col("in")).otherwise(0)).cast("bigint").alias("_blocked"))
    exploded = per_name.select("tenant", F.explode(domain_suffixes(F.col("qname"))).alias("suffix"),
                               "_rows", "_events", "_blocked")
    return exploded.groupBy("tenant", "suffix").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_blocked").cast("bigint").alias("blocked_events"))


def origin_volume_anomalies(logs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours in which an origin sent more than mean + ``sigmas`` population deviations of its hourly queries."""
    dtype = logs.schema["timestamp"].dataType
    hourly = logs.where(F.col("timestamp").isNotNull() & F.col("origin_id").isNotNull()).select(
        _log_origin_key(logs).alias("origin_id"), hour_start(F.col("timestamp"), dtype).alias("hour")) \
        .groupBy("origin_id", "hour").agg(F.count(F.lit(1)).alias("queries"))
    # One row per origin and hour remains, so a busy origin adds at most one row per hour here.
    per_origin = Window.partitionBy("origin_id")
    stats = hourly.select("*", F.avg("queries").over(per_origin).alias("mean"),
                          F.stddev_pop("queries").over(per_origin).alias("stddev"))
    flagged = stats.where(
        (F.col("stddev") > 0) & (F.col("queries") > F.col("mean") + sigmas * F.col("stddev")))
    return flagged.select(F.col("origin_id").cast("bigint"), "hour", "queries", "mean", "stddev")


# --- estimates ---------------------------------------------------------------------

def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch.

    Small sets are kept as exact coupon lists inside the sketch, so small counts
    come back exact; large ones switch to HLL registers (about 0.8% relative
    error at ``lg_k=14``). Sketches merge across tasks, so the aggregation is
    partial before the shuffle like any other.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_domains_per_tenant(good: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct cleaned domains per tenant."""
    # The sketch passes over empty strings, which count as a value here.
    empty = F.coalesce(F.max((F.col("qname") == "").cast("int")), F.lit(0))
    return good.groupBy("tenant").agg((distinct_estimate("qname", lg_k) + empty).alias("distinct_domains"))


def approx_distinct_origins_per_domain(attributed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct attributed origins per cleaned domain."""
    named = attributed.where(F.col("qname").isNotNull()).select(
        clean_domain(F.col("qname")).alias("domain"), "originId")
    return named.groupBy("domain").agg(distinct_estimate("originId", lg_k).alias("origins"))


def heavy_domains_per_tenant(good: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of their tenant's good events.

    Events per (tenant, domain) are summed exactly with partial aggregation, so
    the counts carry no estimation error; tenant totals come from a second,
    per-tenant aggregation of those sums.
    """
    per_domain = good.groupBy("tenant", "qname").agg(F.sum("in").cast("bigint").alias("_e"))
    totals = per_domain.groupBy("tenant").agg(F.sum("_e").alias("_total"))
    heavy = per_domain.join(totals, "tenant").where(F.col("_e") >= F.lit(share) * F.col("_total"))
    return heavy.select("tenant", "qname", F.col("_e").cast("double").alias("est_events"))


def count_quantiles_per_tenant(good: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of collapsed counts per tenant."""
    q = F.percentile_approx("in", [0.5, 0.9, 0.99], accuracy)
    agg = good.groupBy("tenant").agg(q.alias("_q"))
    return agg.select("tenant", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])




def identity_blocked_rates(prepared_good: DataFrame) -> DataFrame:
    """Per identity: good rows, events, blocked events and their share, distinct cleaned domains."""
    rows = prepared_good.select(
        "orgId", "originId", "label", "qname_count",
        clean_domain(F.col("qname")).alias("_domain"),
        blocked_flag(F.col("handling"), F.col("_cats")).alias("_blocked"))
    agg = rows.groupBy("orgId", "originId", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("qname_count").cast("bigint").alias("events"),
        F.sum(F.col("qname_count") * F.col("_blocked")).cast("bigint").alias("blocked_events"),
        F.count_distinct("_domain").alias("domains"))
    share = F.when(F.col("events") > 0, F.col("blocked_events") / F.col("events"))
    return agg.select("orgId", "originId", "label", "rows", "events", "blocked_events",
                      share.cast("double").alias("blocked_share"), "domains")


def newly_seen_domains_per_day(logs: DataFrame, enrolled: DataFrame, directory: DataFrame) -> DataFrame:
    """Per tenant and UTC day, how many cleaned domains were first asked for that day.

    Raw rows are reduced to the first time each origin asked each raw name before
    anything is joined, so the join and the per-tenant minimum see one row per
    (origin, name) instead of every query.
    """
    from tenantdns.functions.times import epoch_micros
    from tenantdns.operators.routing import route

    dtype = logs.schema["timestamp"].dataType
    first = logs.where(F.col("timestamp").isNotNull() & F.col("qname").isNotNull() & F.col("origin_id").isNotNull()) \
        .select(_log_origin_key(logs).alias("_origin_key"), "qname",
                epoch_micros(F.col("timestamp"), dtype).alias("_us")) \
        .groupBy("_origin_key", "qname").agg(F.min("_us").alias("_us"))
    ids = identity_keys(enrolled).select("_origin_key", org_key(F.col("orgId")).alias("org_key"))
    attributed = first.join(ids, "_origin_key").select("org_key", clean_domain(F.col("qname")).alias("domain"), "_us")
    per_domain = route(attributed, directory).groupBy("tenant", "domain").agg(F.min("_us").alias("_us"))
    day = F.date_from_unix_date(F.floor(F.col("_us") / 86_400_000_000).cast("int"))
    return per_domain.groupBy("tenant", day.alias("day")).agg(F.count(F.lit(1)).alias("new_domains"))
