"""The normalizer's stages wired together over one dataset folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.operators.attribution import attribute_events
from tenantdns.operators.collapse import collapse_events
from tenantdns.operators.identities import enrolled_identities, exclude_orgs, tenant_directory
from tenantdns.functions.keys import org_key
from tenantdns.functions.verdicts import BLOCKING_VERDICTS, PROXY_CATEGORY, PROXY_VERDICTS
from tenantdns.operators.normalize import line_of, prepare, reject_payload
from tenantdns.operators.routing import route
from tenantdns.sources import (
    TableSet,
    read_log_lines,
    read_parquet_logs,
    scan_exclusions,
    scan_identities,
    scan_tenants,
    text_log_fields,
)


@dataclass
class Inputs:
    """Source tables of one normalization run."""

    logs: DataFrame
    identities: DataFrame
    tenants: DataFrame
    text: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, text: bool = False, exclusions: bool = False,
                    exact_positions: bool = False) -> "Inputs":
        tables = TableSet(spark, folder)
        if text:
            logs = text_log_fields(read_log_lines(spark, tables.path("dns_log_lines")))
        else:
            logs = read_parquet_logs(spark, tables.path("dns_queries"))
        identities = scan_identities(spark, tables.path("origin_identities"))
        if exclusions:
            identities = exclude_orgs(identities, scan_exclusions(spark, tables.path("excluded_orgs")))
        tenants = scan_tenants(spark, tables.path("tenant_routes"), exact_positions=exact_positions)
        return cls(logs, identities, tenants, text)


@dataclass
class Options:
    """Behaviour switches; the defaults keep the established output format byte for byte.

    ``clock="12h"`` prints hours on a 12-hour clock with no AM/PM marker;
    ``drop_top_bits=True`` loses the two highest bits of text-log category masks;
    ``dedupe_tenants=False`` multiplies identities by their org's tenant listings.
    Each of the three keeps a long-standing quirk that downstream consumers of
    the files may rely on; flip it to correct it. The verdict lists and the proxy
    category define the blocked flag (and which verdicts need categories).
    """

    label_mode: str = "type_label"
    clock: str = "12h"
    drop_top_bits: bool = True
    dedupe_tenants: bool = False
    blocking: tuple = BLOCKING_VERDICTS
    proxied: tuple = PROXY_VERDICTS
    proxy_category: int = PROXY_CATEGORY

    def rules(self) -> dict:
        """The blocked-request rule: blocking verdicts, proxied verdicts and the proxy category."""
        return {"blocking": self.blocking, "proxied": self.proxied, "proxy_category": self.proxy_category}


@dataclass
class Stages:
    collapsed: DataFrame
    enrolled: DataFrame
    attributed: DataFrame
    prepared: DataFrame
    directory: DataFrame


def placed_identities(enrolled: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrolled identities with the tenant and device of their org.

    Identities are few: routed here, no output line needs a join, or a shuffle, to find its tenant.
    """
    return route(enrolled.select(org_key(F.col("orgId")).alias("org_key"), "*"), directory).drop("org_key")


def stages(inputs: Inputs, options: Options | None = None) -> Stages:
    """Collapse, enrol, attribute and prepare (reason and decoded values) in turn."""
    options = options or Options()
    collapsed = collapse_events(inputs.logs)
    enrolled = enrolled_identities(inputs.identities, inputs.tenants, options.dedupe_tenants)
    directory = tenant_directory(inputs.tenants)
    attributed = attribute_events(collapsed, placed_identities(enrolled, directory), placed=("tenant", "device"))
    prepared = prepare(attributed, inputs.text, options.drop_top_bits, options.proxied)
    return Stages(collapsed, enrolled, attributed, prepared, directory)


def routed_rows(st: Stages, options: Options | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every attributed row routed, as ``org_key, tenant, device, reject_reason, in, line, payload``.

    ``line`` is the output line of a good row; ``payload`` is what gets written:
    the line, or the reject's JSON object.
    """
    return rendered_rows(st.prepared, options, carry)


def rendered_rows(p: DataFrame, options: Options | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """As ``routed_rows``, from prepared rows that hold their tenant and device."""
    options = options or Options()
    rows = p.select(
        *carry,
        "org_key",
        "tenant",
        "device",
        "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.col("qname_count").cast("bigint")).alias("in"),
        line_of(p, options.label_mode, options.clock, **options.rules()).alias("line"),
        F.when(F.col("reject_reason").isNotNull(), reject_payload(p)).alias("_reject"),
    )
    return rows.select(*carry, "org_key", "tenant", "device", "reject_reason", "in", "line",
                       F.coalesce("line", "_reject").alias("payload"))


def routed_good(st: Stages, options: Options | None = None) -> DataFrame:
    """Good rows routed, with their normalized fields and raw categories.

    Columns: ``org_key, tenant, device, timeStamp, label, in, qname`` (cleaned),
    ``blocked``, ``categories`` (as attributed), ``line``.
    """
    from tenantdns.functions.labels import render_line
    from tenantdns.operators.normalize import NORMALIZED_COLUMNS, normalized_fields

    options = options or Options()
    good = st.prepared.where(F.col("reject_reason").isNull())
    fields = good.select("org_key", "tenant", "device", "categories",
                         *normalized_fields(good, options.label_mode, options.clock, **options.rules()))
    lined = fields.select("*", render_line(*[F.col(c) for c in NORMALIZED_COLUMNS]).alias("line"))
    return lined.select("org_key", "tenant", "device", "timeStamp", "label", "in", "qname", "blocked", "categories", "line")
