"""Physical plans: no Python evaluation, pruned scans, pushed filters, partial aggregation."""

import pytest

from tenantdns.plans import core, insights
from tenantdns.plans.pipeline import Inputs, routed_rows, stages
from tests.conftest import dataset


def executed_plan(df) -> str:
    """The final adaptive plan, read after running the DataFrame's own query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    core.normalize_events, core.normalize_text_events, core.route_to_tenant, core.tenant_event_counts,
    core.resolve_origin, insights.hourly_tenant_volume, insights.domain_suffix_rollup,
    insights.top_blocked_domains_per_tenant, insights.approx_distinct_domains_per_tenant,
])
def test_no_python_in_plan(spark, query):
    plan = executed_plan(query(spark, dataset("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_log_scan_reads_only_the_five_columns(spark):
    plan = executed_plan(routed_rows(stages(Inputs.from_folder(spark, dataset("sf0.001")))))
    scans = [line for line in plan.splitlines() if "dns_queries.parquet" in line or "FileScan parquet" in line]
    log_scans = [s for s in scans if "origin_id" in s and "qname" in s]
    assert log_scans
    for s in log_scans:
        assert "query_type" not in s and "internal_ip" not in s
        assert "IsNotNull(origin_id)" in s


def test_collapse_aggregates_partially_before_the_shuffle(spark):
    plan = executed_plan(core.collapse_events(spark, dataset("sf0.001")))
    assert "partial_max" in plan and "partial_count" in plan


def test_top_k_keeps_k_rows_per_task(spark):
    plan = executed_plan(insights.top_blocked_domains_per_tenant(spark, dataset("sf0.001")))
    assert "WindowGroupLimit" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_skew_thresholds(spark):
    """Scale the adaptive skew thresholds down to test-sized data, then restore them."""
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_origin_logs(spark, n):
    """Made-up log rows for the test: origin 7 sends a third of them, each to its own name."""
    from pyspark.sql import functions as F

    return spark.range(n).select(
        F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id")).alias("timestamp"),
        F.lit("normal").alias("handling"),
        F.array(F.lit(1)).alias("categories"),
        F.concat(F.lit("d"), F.col("id").cast("string"), F.lit(".example")).alias("qname"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("origin_id"),
    )


def test_hot_origin_join_is_split(spark, small_skew_thresholds):
    from pyspark.sql import functions as F

    from tenantdns.operators.attribution import attribute_events
    from tenantdns.operators.collapse import collapse_events

    n = 30_000
    ids = spark.range(n + 200).select(F.lit("1").alias("orgId"), F.lit("3").alias("originTypeId"),
                                      F.col("id").cast("string").alias("originId"), F.lit("x").alias("label"))
    attributed = attribute_events(collapse_events(_hot_origin_logs(spark, n)), ids)
    plan = executed_plan(attributed)
    assert "SortMergeJoin(skew=true)" in plan
    assert attributed.count() == n


def test_hot_tenant_is_written_by_several_tasks(spark, small_skew_thresholds):
    import datetime as dt
    import glob
    import tempfile

    from pyspark.sql import functions as F

    from tenantdns.sinks import read_data_lines, write_run_files

    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 50).cast("string")))
        .alias("tenant"),
        F.lit("d").alias("device"), F.lit(None).cast("string").alias("reject_reason"),
        F.concat(F.lit("line-"), F.col("id").cast("string")).alias("payload"))
    out = tempfile.mkdtemp(prefix="tenantdns-hot-")
    run = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)
    write_run_files(rows, out, run, max_lines=1_000_000)
    assert len(glob.glob(f"{out}/*/*/kind=lines/tenant=hot/**/*.txt.gz", recursive=True)) > 1
    assert read_data_lines(spark, out, run).count() == n


def test_lines_and_counts_go_beyond_32_bits(spark):
    from tenantdns.operators.normalize import normalize_events, render_lines

    row = spark.sql("SELECT timestamp'2026-11-02 00:00:00' timestamp, 'normal' handling, array(1) categories, 'a.example' qname, "
                    "'7' orgId, 'b' originTypeId, '1' originId, 'a' label, 3000000000L qname_count")
    assert ",3000000000,3000000000,3000000000,a.example," in render_lines(normalize_events(row)).first()["line"]
