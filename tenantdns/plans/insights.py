"""Report queries over a dataset folder: coverage gaps, volumes, rankings, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.operators import insights as ins
from tenantdns.operators.audit import audit_with_quarantine, text_to_parquet_rows
from tenantdns.operators.components import shared_origin_components as _components
from tenantdns.operators import threats
from tenantdns.operators.routing import route
from tenantdns.plans.pipeline import Inputs, routed_good, stages
from tenantdns.plans.workspace import run_folder
from tenantdns.sources import TableSet, scan_identities


def _stages(spark, folder, text=False):
    return stages(Inputs.from_folder(spark, folder, text=text))


def _good(spark, folder) -> DataFrame:
    return routed_good(_stages(spark, folder))


def unattributed_origins(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    st = stages(inputs)
    return ins.unattributed_origins(inputs.logs, st.enrolled, inputs.identities)


def inactive_tenant_orgs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    st = stages(inputs)
    return ins.inactive_tenant_orgs(st.directory, inputs.logs, st.enrolled)


def _routed_rejects(st) -> DataFrame:
    p = st.prepared.where(F.col("reject_reason").isNotNull())
    return route(p.select("org_key", "reject_reason", "qname_count"), st.directory)


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ins.reject_reason_summary({
        "parquet": _routed_rejects(_stages(spark, folder)),
        "text": _routed_rejects(_stages(spark, folder, text=True)),
    })


def top_blocked_domains_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return ins.top_blocked_domains(_good(spark, folder))


def category_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ins.category_event_counts(_good(spark, folder))


def verdict_mix_per_org(spark: SparkSession, folder: str) -> DataFrame:
    return ins.verdict_mix(_stages(spark, folder).attributed)


def hourly_tenant_volume(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    st = stages(inputs)
    return ins.hourly_tenant_volume(inputs.logs, st.enrolled, st.directory)


def duplicate_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ins.duplicate_output_lines(_good(spark, folder))


def domain_suffix_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ins.domain_suffix_rollup(_good(spark, folder))


def origin_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return ins.origin_volume_anomalies(Inputs.from_folder(spark, folder).logs)


def approx_distinct_domains_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return ins.approx_distinct_domains_per_tenant(_good(spark, folder))


def approx_distinct_origins_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    return ins.approx_distinct_origins_per_domain(_stages(spark, folder).attributed)


def approx_heavy_domains_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return ins.heavy_domains_per_tenant(_good(spark, folder))


def approx_count_quantiles_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return ins.count_quantiles_per_tenant(_good(spark, folder))


def shared_origin_components(spark: SparkSession, folder: str) -> DataFrame:
    from tenantdns.plans.workspace import shared_folder

    shared_folder(spark)
    return _components(scan_identities(spark, TableSet(spark, folder).path("origin_identities")))


def _lines_table(spark, folder) -> DataFrame:
    return spark.read.parquet(TableSet(spark, folder).path("dns_log_lines"))


def text_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every line; the lines that are not ok are written unchanged to a quarantine table."""
    return audit_with_quarantine(_lines_table(spark, folder), run_folder(spark, "text_line_quarantine"))


def text_to_parquet_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the text log to a Parquet log table and read it back."""
    out = run_folder(spark, "text_to_parquet_logs")
    text_to_parquet_rows(_lines_table(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def format_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose number of copies differs between the Parquet path and its text rendering."""
    from tenantdns.operators.parity import format_parity

    inputs = Inputs.from_folder(spark, folder)
    return format_parity(inputs.logs, inputs.identities, inputs.tenants)


def malicious_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of held-out domains from a character-level model trained on the others."""
    from tenantdns.operators.classifier import domain_examples, score_held_out
    from tenantdns.plans.workspace import shared_folder

    shared_folder(spark)
    examples = domain_examples(_stages(spark, folder).attributed).checkpoint(eager=True)
    return score_held_out(examples)


def identity_blocked_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolled identity: events, blocked events and share, distinct domains (good Parquet rows)."""
    prepared = _stages(spark, folder).prepared
    return ins.identity_blocked_rates(prepared.where(F.col("reject_reason").isNull()))


def newly_seen_domains_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and UTC day, the number of cleaned domains first asked for that day."""
    inputs = Inputs.from_folder(spark, folder)
    st = stages(inputs)
    return ins.newly_seen_domains_per_day(inputs.logs, st.enrolled, st.directory)


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Queried names that are one typed character away from a busier name."""
    return threats.lookalike_domains(Inputs.from_folder(spark, folder).logs)


def beaconing_origins(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each origin asks for each domain."""
    return threats.beaconing_origins(Inputs.from_folder(spark, folder).logs)
