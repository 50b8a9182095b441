"""End-to-end runs: written lines against reference SQL, and the laws between outputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantdns.plans import jobs, jobs_sql
from tenantdns.plans.enrollment import publish_late_enrollments
from tenantdns.plans.jobs import DEFAULT_RUN_TIME, run_normalization
from tenantdns.plans.pipeline import Inputs
from tenantdns.plans.workspace import run_folder
from tenantdns.sinks import CommitConflict, Deliveries, merge_data_files, read_data_lines, read_metric_points, read_rejects, write_run_files
from tests.conftest import assert_same_rows, dataset, duck_rows, spark_rows

JOBS = {
    "normalize_parquet_job": (jobs.normalize_parquet_job, jobs_sql.NORMALIZE_PARQUET_JOB_SQL),
    "normalize_text_job": (jobs.normalize_text_job, jobs_sql.NORMALIZE_TEXT_JOB_SQL),
    "normalize_parquet_origin_id_job": (jobs.normalize_parquet_origin_id_job,
                                        jobs_sql.NORMALIZE_PARQUET_ORIGIN_ID_JOB_SQL),
    "normalize_text_origin_id_job": (jobs.normalize_text_origin_id_job, jobs_sql.NORMALIZE_TEXT_ORIGIN_ID_JOB_SQL),
    "normalize_with_exclusions_job": (jobs.normalize_with_exclusions_job,
                                      jobs_sql.NORMALIZE_WITH_EXCLUSIONS_JOB_SQL),
    "normalize_text_corrected_job": (jobs.normalize_text_corrected_job, jobs_sql.NORMALIZE_TEXT_CORRECTED_JOB_SQL),
    "write_tenant_logs": (jobs.write_tenant_logs, jobs_sql.NORMALIZE_PARQUET_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_lines_match_reference_sql(spark, name):
    query, statement = JOBS[name]
    path = dataset("odd")
    assert_same_rows(spark_rows(query(spark, path)), duck_rows(path, statement))


def test_run_laws_hold_per_org(spark):
    """Lines per org equal processed_agg_events; rejects per org equal failed_events."""
    folder = dataset("odd")
    report = run_normalization(spark, Inputs.from_folder(spark, folder), run_folder(spark, "laws"),
                               DEFAULT_RUN_TIME, max_lines=50)
    recon = jobs.reconcile(spark, jobs._routed(spark, folder), report)
    assert recon.where(~F.col("ok")).count() == 0
    points = read_metric_points(spark, report.metrics_path, report.run_time)
    good = points.where(F.col("name").endswith("processed.agg_events.count")).groupBy("tenant", "device") \
        .agg(F.sum("value").alias("v"))
    lines = read_data_lines(spark, report.output_path, report.run_time).groupBy("tenant", "device").count()
    joined = lines.join(good, ["tenant", "device"], "full")
    assert joined.where(F.col("count").cast("double") != F.col("v")).count() == 0
    failed = points.where(F.col("name").endswith("failed.events.count")).agg(F.sum("value")).first()[0]
    assert read_rejects(spark, report.output_path, report.run_time).count() == failed
    assert points.where(F.col("name").endswith("processed.e2e.sec")).count() == 1


def test_files_respect_max_lines(spark):
    manifest = jobs.output_manifest(spark, dataset("odd"), max_lines=40)
    assert manifest.agg(F.max("lines")).first()[0] <= 40
    assert manifest.select("delivery_key").distinct().count() == manifest.count()
    per_route = manifest.groupBy("tenant", "device").agg(F.sum("lines").alias("n"))
    expected = jobs._routed(spark, dataset("odd")).where(F.col("reject_reason").isNull()) \
        .groupBy("tenant", "device").count()
    assert per_route.join(expected, ["tenant", "device"], "full").where(F.col("n") != F.col("count")).count() == 0


def test_rerun_replaces_only_its_own_run(spark):
    folder = dataset("sf0.001")
    out = run_folder(spark, "reruns")
    inputs = Inputs.from_folder(spark, folder)
    other = DEFAULT_RUN_TIME + dt.timedelta(hours=1)
    run_normalization(spark, inputs, out, DEFAULT_RUN_TIME)
    run_normalization(spark, inputs, out, other)
    run_normalization(spark, inputs, out, DEFAULT_RUN_TIME)
    first = read_data_lines(spark, out, DEFAULT_RUN_TIME).count()
    second = read_data_lines(spark, out, other).count()
    assert first == second > 0
    assert read_data_lines(spark, out).count() == first + second


def test_failed_run_emits_one_point_and_fails(spark):
    from pyspark.sql import Row

    folder = dataset("sf0.001")
    inputs = Inputs.from_folder(spark, folder, exact_positions=True)
    bad = spark.createDataFrame([Row(orgId="x1", originId="1", tenantId="t", deviceId="d", region="r",
                                     s3bucket="b", pos=-1)])
    inputs.tenants = bad.unionByName(inputs.tenants)
    out = run_folder(spark, "failing")
    with pytest.raises(Exception):
        run_normalization(spark, inputs, out, DEFAULT_RUN_TIME)
    points = read_metric_points(spark, out + "_metrics", DEFAULT_RUN_TIME).collect()
    assert [(p.name, p.value, p.tenant, p.device) for p in points] == [("dns.failures.count", 1.0, "all", "all")]


def test_job_over_files_matches_job_over_tables(spark):
    """Text log files and CSV directories through the path entry give the same lines."""
    import os
    import tempfile

    from tenantdns.plans.jobs import normalize_logs

    src = dataset("odd")
    files = tempfile.mkdtemp(prefix="tenantdns-files-")
    spark.read.parquet(os.path.join(src, "dns_log_lines.parquet")).coalesce(3) \
        .write.option("compression", "snappy").text(os.path.join(files, "logs"))
    for name in ("origin_identities", "tenant_routes"):
        (spark.read.parquet(os.path.join(src, f"{name}.parquet")).coalesce(1).write
            .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(files, f"{name}.csv")))
    report = normalize_logs(
        spark, os.path.join(files, "logs"), os.path.join(files, "origin_identities.csv"),
        os.path.join(files, "tenant_routes.csv"), run_folder(spark, "from_files"), DEFAULT_RUN_TIME,
        log_format="text")
    lines = read_data_lines(spark, report.output_path, report.run_time)
    assert_same_rows(spark_rows(lines), duck_rows(src, jobs_sql.NORMALIZE_TEXT_JOB_SQL))


def test_delivery_summary_agrees_with_manifest(spark):
    import os

    summary = {(r.tenant, r.device): r for r in jobs.tenant_delivery_summary(spark, dataset("odd"), max_lines=40).collect()}
    manifest = jobs.output_manifest(spark, dataset("odd"), max_lines=40)
    per_route = {}
    for r in manifest.collect():
        files, lines = per_route.get((r.tenant, r.device), (0, 0))
        per_route[(r.tenant, r.device)] = (files + 1, lines + r.lines)
        assert os.path.getsize(r.path.replace("file:", "")) > 0
    assert {k: (v.files, v.lines) for k, v in summary.items()} == per_route
    assert all(v.compressed_bytes > 0 for v in summary.values())


def test_rerun_leaves_nothing_of_a_tenant_that_dropped_out(spark):
    out, inputs = run_folder(spark, "fewer_tenants"), Inputs.from_folder(spark, dataset("sf0.001"))
    run_normalization(spark, inputs, out, DEFAULT_RUN_TIME)
    gone = read_data_lines(spark, out).agg(F.min("tenant")).first()[0]
    inputs.tenants = inputs.tenants.where(F.col("tenantId") != gone)
    run_normalization(spark, inputs, out, DEFAULT_RUN_TIME)
    written = read_data_lines(spark, out).select("tenant").union(read_rejects(spark, out).select("tenant"))
    assert written.where(F.col("tenant").isin(gone, f"{gone}_failed")).count() == 0 < written.count()


def test_backlog_runs_each_day_once(spark):
    out, inputs = run_folder(spark, "backlog"), Inputs.from_folder(spark, dataset("sf0.001"))
    days = [r[0] for r in inputs.logs.select(F.to_date("timestamp")).distinct().orderBy(F.col("to_date(timestamp)").desc()).limit(2).collect()]
    inputs.logs = inputs.logs.where(F.to_date("timestamp").isin(days) | F.col("timestamp").isNull())
    assert len(jobs.normalize_backlog(spark, inputs, out)) == 3
    before = spark_rows(read_data_lines(spark, out))
    assert jobs.normalize_backlog(spark, inputs, out) == []
    assert_same_rows(spark_rows(read_data_lines(spark, out)), before)
    inputs.logs = inputs.logs.where(F.to_date("timestamp") == days[0])
    whole = run_normalization(spark, inputs, run_folder(spark, "one_day"), DEFAULT_RUN_TIME)
    lines = read_data_lines(spark, out).where(F.col("run_date") == str(days[0])).select("tenant", "device", "line")
    assert_same_rows(spark_rows(lines), spark_rows(read_data_lines(spark, whole.output_path).select("tenant", "device", "line")))


def test_replayed_rejects_become_lines_or_stay_rejects(spark):
    report = jobs._run(spark, dataset("odd"), "replay", text=True)
    later = report.run_time + dt.timedelta(hours=1)
    for _ in range(2):
        jobs.replay_text_rejects(spark, report.output_path, report.run_time, later)
    before = read_rejects(spark, report.output_path, report.run_time, text=True)
    recovered = read_data_lines(spark, report.output_path, later).count()
    left = read_rejects(spark, report.output_path, later, text=True)
    assert recovered > 0 and recovered + left.count() == before.count()
    assert left.where("categories = '-' OR categories LIKE '0x%'").count() == 0


def test_delivered_lines_parse_from_the_end(spark):
    from tenantdns.operators.delivered import parse_delivered

    lines = ["2026-11-2T01:02:03,a|b,1,1,1,x.test,53,0", "2026-11-02T01:02:03,net|b, c|d ,7,7,7,,53,1",
             "2026-11-02T13:02:03,a|b,1,1,1,x.test,53,0", "2026-11-02T01:02:03,ab,1,1,1,x.test,53,0"]
    rows = spark.createDataFrame([("t", "003", "2026-11-09", line) for line in lines], "tenant string, device string, run_date string, line string")
    good = [tuple(r)[4:] for r in parse_delivered(rows).where("queries IS NOT NULL").collect()]
    assert good == [("2026-11-02T01:02:03", "net", "b, c|d ", 7, "", 1)]


def test_all_delivered_lines_are_loaded(spark):
    loaded = jobs.load_delivered_logs_job(spark, dataset("sf0.001"))
    assert loaded.count() == jobs.normalize_parquet_job(spark, dataset("sf0.001")).count()


def test_own_load_stage_joins_both_logs(spark):
    assert jobs.normalize_custom_stages_job(spark, dataset("sf0.001")).count() \
        > jobs.normalize_parquet_job(spark, dataset("sf0.001")).count()


def test_merged_delivery_holds_the_same_lines_in_few_files(spark):
    out, merged, again = (run_folder(spark, name) for name in ("many_files", "merged", "merged_again"))
    inputs = Inputs.from_folder(spark, dataset("sf0.001"))
    for minute in range(2):
        run_normalization(spark, inputs, out, DEFAULT_RUN_TIME + dt.timedelta(minutes=minute), max_lines=10)
    before = spark_rows(read_data_lines(spark, out))
    merge_data_files(read_data_lines(spark, out), merged, max_lines=20)
    merge_data_files(read_data_lines(spark, merged), again, max_lines=20)
    assert_same_rows(spark_rows(read_data_lines(spark, merged)), before)
    assert_same_rows(spark_rows(read_data_lines(spark, again)), before)
    assert_same_rows(spark_rows(read_data_lines(spark, out)), before)
    per_file = read_data_lines(spark, merged, with_path=True).groupBy("tenant", "device", "run_date", "path").count()
    folders = per_file.groupBy("tenant", "device", "run_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("count").alias("lines"), F.max("count").alias("most")).collect()
    assert all(r["most"] <= 20 and r["files"] <= 2 * -(-r["lines"] // 20) for r in folders)
    assert max(r["lines"] for r in folders) > 20


def routed_rows(spark, rows):
    return spark.createDataFrame(rows, "tenant string, device string, reject_reason string, payload string")


def test_tenant_named_like_rejects_keeps_its_lines(spark):
    out = run_folder(spark, "clashing_names")
    write_run_files(routed_rows(spark, [("x", "1", None, "line of x"), ("x", "1", "bad", "{}"), ("x_failed", "1", None, "line of x_failed")]), out, DEFAULT_RUN_TIME)
    assert {(r["tenant"], r["line"]) for r in read_data_lines(spark, out).collect()} == {("x", "line of x"), ("x_failed", "line of x_failed")}
    assert [r["tenant"] for r in read_rejects(spark, out).collect()] == ["x_failed"]


def test_readers_see_committed_files_only(spark):
    """A run and a merge that stop before their commit change nothing, and both can be repeated."""
    deliveries = Deliveries(spark, run_folder(spark, "deliveries"))
    assert deliveries.newest() == 0 and deliveries.lines().count() == 0
    for n in range(3):
        folder = deliveries.new_folder()
        write_run_files(routed_rows(spark, [("t", "003", None, f"{n} {i}") for i in range(5 * n)]), folder, DEFAULT_RUN_TIME, max_lines=2)
        before = deliveries.newest(), deliveries.lines().count()
        write_run_files(routed_rows(spark, [("t", "003", None, "never published")]), deliveries.new_folder(), DEFAULT_RUN_TIME)
        assert (deliveries.newest(), deliveries.lines().count()) == before
        assert deliveries.publish(f"run {n}", folder, ("lines", "rejects")) == n + 1
        with pytest.raises(ValueError, match="published already"):
            deliveries.publish(f"run {n}", folder, ("lines",))
    lines = spark_rows(deliveries.lines())
    merge_data_files(deliveries.lines(), deliveries.new_folder())
    assert deliveries.newest() == 3
    assert deliveries.merge(max_lines=10) == 4
    assert_same_rows(spark_rows(deliveries.lines()), lines)
    assert [deliveries.lines(n).count() for n in range(1, 5)] == [0, 5, 15, 15]
    assert {(r["snapshot"], r["device"], r["files"], r["lines"]) for r in deliveries.history().collect()} == {(2, "003", 3, 5), (3, "003", 8, 15), (4, "003", 2, 15)}
    assert deliveries.has_run("run 1")
    assert {e.folder for e in deliveries.entries() if e.kind == "rejects"} == {e.folder for e in deliveries.entries(3)}


def test_second_of_two_commits_is_refused(spark):
    deliveries = Deliveries(spark, run_folder(spark, "conflict"))
    deliveries.commit([], 0)
    with pytest.raises(CommitConflict):
        deliveries.commit([], 0)
    assert deliveries.newest() == 1


def test_published_run_holds_what_a_plain_run_writes(spark):
    deliveries, inputs = Deliveries(spark, run_folder(spark, "published")), Inputs.from_folder(spark, dataset("sf0.001"))
    assert jobs.publish_run(deliveries, inputs, DEFAULT_RUN_TIME)
    assert not jobs.publish_run(deliveries, inputs, DEFAULT_RUN_TIME)
    assert_same_rows(spark_rows(deliveries.lines()), duck_rows(dataset("sf0.001"), jobs_sql.NORMALIZE_PARQUET_JOB_SQL))


def test_late_enrollment_needs_a_record_and_covers_new_ids_alone(spark):
    """Made-up directories: org 2 and origin 11 enroll late, org 3 never does."""
    def inputs(orgs, origins):
        logs = spark.createDataFrame([(dt.datetime(2026, 11, 2), "normal", [1], f"{o}.example", o) for o in (10, 11, 20, 30)],
                                     "timestamp timestamp, handling string, categories array<int>, qname string, origin_id long")
        identities = spark.createDataFrame([(str(o)[0], str(o), f"label {o}", "1") for o in origins], "orgId string, originId string, label string, originTypeId string")
        tenants = spark.createDataFrame([(org, f"tenant {org}", "d", n) for n, org in enumerate(orgs)], "orgId string, tenantId string, deviceId string, pos long")
        return Inputs(logs, identities, tenants)

    deliveries = Deliveries(spark, run_folder(spark, "late"))
    with pytest.raises(ValueError, match="no record"):
        publish_late_enrollments(deliveries, inputs("1", [10]), DEFAULT_RUN_TIME, DEFAULT_RUN_TIME)
    later = [DEFAULT_RUN_TIME + dt.timedelta(days=n) for n in range(4)]
    grown = inputs("12", [10, 11, 20, 30])
    assert jobs.publish_run(deliveries, inputs("1", [10, 20, 30]), later[0])
    assert publish_late_enrollments(deliveries, grown, later[0], later[1])
    assert not publish_late_enrollments(deliveries, grown, later[0], later[2])
    deliveries.merge()
    assert publish_late_enrollments(deliveries, inputs("123", [10, 11, 20, 30]), later[0], later[3])
    assert sorted((r["run_date"][-2:], r["line"].split(",")[-3]) for r in deliveries.lines().collect()) == [
        ("09", "10.example"), ("10", "11.example"), ("10", "20.example"), ("12", "30.example")]
    points = read_metric_points(spark, f"{deliveries.root}_metrics", later[1])
    assert {r["org_key"] for r in points.where("org_key IS NOT NULL").collect()} == {1, 2}
