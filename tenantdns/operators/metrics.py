"""Per-org measures and tagged metric points.

All four measures of an org come from one grouped aggregation over the routed
rows, aggregated partially per task; nothing per org is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Application prefix of metric names and the constant source tag.
DEFAULT_PREFIX = "dns"
DEFAULT_SOURCE = "tenantdns"
DEFAULT_SERVICE = "normalizer"
BYTES_PER_MB = 1_048_576
DEFAULT_MAX_LINES = 1_000_000

# Measure columns and the metric names they publish under, in publishing order.
MEASURES = (
    ("failed_events", "failed.events.count"),
    ("processed_events", "processed.events.count"),
    ("processed_agg_events", "processed.agg_events.count"),
    ("size_mb", "processed.events.sizeMB"),
)
RUN_SECONDS = "processed.e2e.sec"
RUN_FAILURES = "failures.count"
ALL = "all"


def utf16_units(text: Column) -> Column:
    """Number of UTF-16 code units (characters beyond the BMP count two).

    A line whose UTF-8 byte count equals its character count is ASCII, and its
    length is the answer; only other lines are encoded to count their units.
    """
    chars = F.length(text)
    return F.when(F.octet_length(text) == chars, chars) \
        .otherwise(F.octet_length(F.encode(text, "UTF-16BE")) / 2)


def org_measures(routed: DataFrame, max_lines: int = DEFAULT_MAX_LINES) -> DataFrame:
    """Per org: failed, processed and aggregated event counts, and output size.

    ``routed`` has ``org_key, tenant, device, reject_reason``, ``in`` and ``line``
    (NULL for rejects). ``size_bytes`` is twice the UTF-16 length of the org's good
    lines joined by newlines within batches of ``max_lines`` lines; it is neither
    stored nor compressed size.
    """
    good = F.col("reject_reason").isNull()
    agg = routed.groupBy("org_key", "tenant", "device").agg(
        F.count_if(~good).alias("failed_events"),
        F.coalesce(F.sum(F.when(good, F.col("in").cast("bigint"))), F.lit(0)).cast("bigint").alias("processed_events"),
        F.count_if(good).alias("processed_agg_events"),
        F.coalesce(F.sum(F.when(good, utf16_units(F.col("line")))), F.lit(0)).cast("bigint").alias("_units"),
    )
    n = F.col("processed_agg_events")
    size = F.when(n > 0, 2 * (F.col("_units") + n - F.ceil(n / F.lit(max_lines)))).otherwise(F.lit(0))
    return agg.select(
        "org_key", "tenant", "device", "failed_events", "processed_events", "processed_agg_events",
        size.cast("bigint").alias("size_bytes"),
        F.floor(size / BYTES_PER_MB).cast("bigint").alias("size_mb"),
    )


def tenant_event_counts(measures: DataFrame) -> DataFrame:
    return measures.select("org_key", "tenant", "device", "failed_events", "processed_events", "processed_agg_events")


def tenant_output_size(measures: DataFrame) -> DataFrame:
    return measures.select("org_key", "tenant", "device", "size_bytes", "size_mb")


def metric_tags(tenant: Column, device: Column, cluster: str, service: str, source: str) -> Column:
    return F.create_map(
        F.lit("cluster"), F.lit(cluster),
        F.lit("source"), F.lit(source),
        F.lit("tenant_id"), tenant,
        F.lit("device_id"), device,
        F.lit("service"), F.lit(service),
    )


def metric_points(
    measures: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    cluster: str = "default",
    service: str = DEFAULT_SERVICE,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Four named, tagged points per org: ``org_key, name, value, tenant, device, tags``."""
    stacked = measures.select(
        "org_key", "tenant", "device",
        F.explode(F.array(*[
            F.struct(F.lit(f"{prefix}.{name}").alias("name"), F.col(col).cast("double").alias("value"))
            for col, name in MEASURES
        ])).alias("_m"),
    )
    return stacked.select(
        "org_key", "_m.name", "_m.value", "tenant", "device",
        metric_tags(F.col("tenant"), F.col("device"), cluster, service, source).alias("tags"),
    )


def run_point(spark, name: str, value: float, prefix: str = DEFAULT_PREFIX, cluster: str = "default",
              service: str = DEFAULT_SERVICE, source: str = DEFAULT_SOURCE) -> DataFrame:
    """A run-level point with tenant and device ``all`` (run time or failure count)."""
    one = spark.range(1).select(
        F.lit(None).cast("int").alias("org_key"),
        F.lit(f"{prefix}.{name}").alias("name"),
        F.lit(float(value)).alias("value"),
        F.lit(ALL).alias("tenant"),
        F.lit(ALL).alias("device"),
    )
    return one.select("*", metric_tags(F.col("tenant"), F.col("device"), cluster, service, source).alias("tags"))
