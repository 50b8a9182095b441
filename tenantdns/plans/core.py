"""Queries for each stage of the normalizer, over a dataset folder.

Every query reads whole tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantdns.functions.categories import decode_mask
from tenantdns.functions.domains import clean_domain
from tenantdns.functions.labels import identity_label
from tenantdns.functions.times import decode_tai64n, event_time_text
from tenantdns.functions.verdicts import blocked_flag
from tenantdns.operators import identities as ident
from tenantdns.operators import metrics as met
from tenantdns.operators import normalize as norm
from tenantdns.operators import origins
from tenantdns.operators.attribution import ATTRIBUTED_COLUMNS
from tenantdns.plans.pipeline import Inputs, routed_rows, stages
from tenantdns.sources import (
    TableSet,
    read_log_lines,
    read_parquet_logs,
    scan_exclusions as _scan_exclusions,
    scan_identities as _scan_identities,
    scan_tenants as _scan_tenants,
    text_log_fields,
)


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


def _logs(spark, folder) -> DataFrame:
    return read_parquet_logs(spark, _tables(spark, folder).path("dns_queries"))


def _text_fields(spark, folder) -> DataFrame:
    return read_log_lines(spark, _tables(spark, folder).path("dns_log_lines"))


def _identities(spark, folder) -> DataFrame:
    return _scan_identities(spark, _tables(spark, folder).path("origin_identities"))


def _tenants(spark, folder, exact: bool = False) -> DataFrame:
    return _scan_tenants(spark, _tables(spark, folder).path("tenant_routes"), exact_positions=exact)


# --- sources -------------------------------------------------------------------

def scan_logs_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The five normalizer columns of the Parquet log."""
    return _logs(spark, folder)


def scan_logs_text(spark: SparkSession, folder: str) -> DataFrame:
    """The five named fields of the text log, raw text except the parsed origin id."""
    return text_log_fields(_text_fields(spark, folder)).select(
        "timestamp", "handling", "origin_id", "qname", "categories")


def scan_identities(spark: SparkSession, folder: str) -> DataFrame:
    return _identities(spark, folder)


def scan_tenants(spark: SparkSession, folder: str) -> DataFrame:
    return _tenants(spark, folder, exact=True)


def scan_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The exclusion list; an absent or malformed list reads as an empty table."""
    found = _scan_exclusions(spark, _tables(spark, folder).path("excluded_orgs"))
    if found is None:
        return spark.createDataFrame([], T.StructType([T.StructField("org_id", T.StringType())]))
    return found


# --- column jobs -----------------------------------------------------------------

def clean_domains(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).select("qname", clean_domain(F.col("qname")).alias("clean_qname"))


def _mask_job(spark, folder, drop_top_bits: bool) -> DataFrame:
    mask = F.col("_c13")
    return _text_fields(spark, folder).select(
        mask.alias("mask"), decode_mask(mask, drop_top_bits).alias("categories"))


def decode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _mask_job(spark, folder, True)


def decode_categories_full(spark: SparkSession, folder: str) -> DataFrame:
    return _mask_job(spark, folder, False)


def decode_tai64n_labels(spark: SparkSession, folder: str) -> DataFrame:
    label = F.col("_c0")
    return _text_fields(spark, folder).select(label.alias("label"), decode_tai64n(label).alias("event_time"))


def _time_job(spark, folder, clock: str) -> DataFrame:
    logs = _logs(spark, folder)
    dtype = logs.schema["timestamp"].dataType
    return logs.select("timestamp", event_time_text(F.col("timestamp"), dtype, clock).alias("time_text"))


def format_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return _time_job(spark, folder, "12h")


def format_event_time_24h(spark: SparkSession, folder: str) -> DataFrame:
    return _time_job(spark, folder, "24h")


def flag_blocked(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).select(
        "timestamp", "origin_id", "qname", "handling", "categories",
        blocked_flag(F.col("handling"), F.col("categories")).alias("blocked"))


def flag_blocked_text(spark: SparkSession, folder: str) -> DataFrame:
    decoded = _text_fields(spark, folder).select(
        F.col("_c5").alias("handling"), decode_mask(F.col("_c13")).alias("categories"))
    return decoded.select("handling", "categories", blocked_flag(F.col("handling"), F.col("categories")).alias("blocked"))


def _label_job(spark, folder, mode: str) -> DataFrame:
    ids = _identities(spark, folder)
    return ids.select("*", identity_label(F.col("originTypeId"), F.col("label"), F.col("originId"), mode)
                      .alias("identity_label"))


def label_identities(spark: SparkSession, folder: str) -> DataFrame:
    return _label_job(spark, folder, "type_label")


def label_identities_origin_id(spark: SparkSession, folder: str) -> DataFrame:
    return _label_job(spark, folder, "origin_id")


# --- directories -----------------------------------------------------------------

def enrolled_identities(spark: SparkSession, folder: str) -> DataFrame:
    return ident.enrolled_identities(_identities(spark, folder), _tenants(spark, folder))


def enrolled_identities_deduped(spark: SparkSession, folder: str) -> DataFrame:
    return ident.enrolled_identities(_identities(spark, folder), _tenants(spark, folder), dedupe_tenants=True)


def exclude_orgs(spark: SparkSession, folder: str) -> DataFrame:
    exclusions = _scan_exclusions(spark, _tables(spark, folder).path("excluded_orgs"))
    return ident.exclude_orgs(_identities(spark, folder), exclusions)


def tenant_directory(spark: SparkSession, folder: str) -> DataFrame:
    return ident.tenant_directory(_tenants(spark, folder))


def repeated_tenant_orgs(spark: SparkSession, folder: str) -> DataFrame:
    return ident.repeated_tenant_orgs(_tenants(spark, folder))


def unenrolled_identity_orgs(spark: SparkSession, folder: str) -> DataFrame:
    return ident.unenrolled_identity_orgs(_identities(spark, folder), _tenants(spark, folder))


def shared_origin_orgs(spark: SparkSession, folder: str) -> DataFrame:
    return ident.shared_origin_orgs(_identities(spark, folder))


def resolve_origin(spark: SparkSession, folder: str) -> DataFrame:
    return origins.resolve_origin(_tables(spark, folder).read("origin_candidates"))


def resolve_origin_by_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return origins.resolve_origin_by_table(t.read("origin_candidates"), t.read("origin_types"))


# --- the normalizer's stages -----------------------------------------------------

def _stages(spark, folder, text=False, options=None):
    return stages(Inputs.from_folder(spark, folder, text=text), options)


def collapse_events(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).collapsed.select(
        "handling", "categories", "qname", "origin_id", "timestamp", "qname_count")


def collapse_text_events(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, text=True).collapsed.select(
        "handling", "categories", "qname", "origin_id", "timestamp", "qname_count")


def attribute_events(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).attributed.select(*ATTRIBUTED_COLUMNS)


def attribute_text_events(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, text=True).attributed.select(*ATTRIBUTED_COLUMNS)


def _narrow(normalized: DataFrame) -> DataFrame:
    """Counts as the 32-bit columns of the published text-log table; lines and measures use the full ones."""
    return normalized.withColumns({c: norm.int32_count(F.col(c)) for c in ("in", "out", "sum")})


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    return norm.normalize_events(_stages(spark, folder).attributed)


def normalize_text_events(spark: SparkSession, folder: str) -> DataFrame:
    return _narrow(norm.normalize_events(_stages(spark, folder, text=True).attributed, text=True))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return norm.split_rejects(_stages(spark, folder).attributed)


def split_text_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return norm.split_rejects(_stages(spark, folder, text=True).attributed, text=True)


def render_lines(spark: SparkSession, folder: str) -> DataFrame:
    return norm.render_lines(norm.normalize_events(_stages(spark, folder).attributed))


def route_to_tenant(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder)
    return routed_rows(st).select("org_key", "tenant", "device", "line", "reject_reason")


def _measures(spark, folder, text=False, options=None, max_lines=met.DEFAULT_MAX_LINES):
    st = _stages(spark, folder, text, options)
    return met.org_measures(routed_rows(st, options), max_lines)


def tenant_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return met.tenant_event_counts(_measures(spark, folder))


def tenant_output_size(spark: SparkSession, folder: str) -> DataFrame:
    return met.tenant_output_size(_measures(spark, folder))


def identity_domain_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolled identity: each domain asked, how often, when last, and blocked or not."""
    p = _stages(spark, folder).prepared.where(F.col("reject_reason").isNull())
    return p.select(
        "orgId", "originId", "label",
        clean_domain(F.col("qname")).alias("domain"),
        F.col("qname_count").alias("queries"),
        F.col("timestamp").alias("last_seen"),
        blocked_flag(F.col("handling"), F.col("_cats")).alias("blocked"),
    )
