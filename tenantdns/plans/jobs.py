"""The end-to-end normalization job and the queries that run it.

One run reads a log (Parquet or text), the identity and tenant directories, and
writes, in this order:

1. good lines and rejects, per tenant, device and run date, in one file job;
2. the metric points of every org with attributed rows, plus the run's elapsed
   seconds, once the files are committed.

If anything fails, a single failure point is written for the run and the error is
raised again. Rerunning the same run time replaces that run's files and points
and leaves other runs alone.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tenantdns.functions.times import epoch_micros
from tenantdns.operators import metrics as met
from tenantdns.operators.audit import text_to_parquet_rows
from tenantdns.operators.delivered import load_delivered
from tenantdns.operators.normalize import prepare
from tenantdns.plans.pipeline import Inputs, Options, rendered_rows, routed_rows, stages
from tenantdns.plans.workspace import path_exists, run_folder
from tenantdns.sinks import REJECT_SUFFIX, Deliveries, read_data_lines, read_metric_points, read_rejects, run_id, write_metric_points, write_run_files
from tenantdns.sinks.files import LINES, REJECTS
from tenantdns.sources import TableSet

# Fixed run time of the packaged queries, so their output is reproducible.
DEFAULT_RUN_TIME = dt.datetime(2026, 11, 9, 6, 30, tzinfo=dt.timezone.utc)
# Run time of a backlog's rows without a time.
UNDATED = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class Publishing:
    """How metric points are named and tagged."""

    prefix: str = met.DEFAULT_PREFIX
    cluster: str = "default"
    service: str = met.DEFAULT_SERVICE
    source: str = met.DEFAULT_SOURCE

    def kwargs(self) -> dict:
        return {"prefix": self.prefix, "cluster": self.cluster, "service": self.service, "source": self.source}


@dataclass
class RunReport:
    output_path: str
    metrics_path: str
    run_time: dt.datetime
    seconds: int
    options: Options = field(default_factory=Options)


def default_metrics_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_metrics"


@dataclass
class JobStages:
    """The four stages of a run, each replaceable alone.

    ``load()`` gives attributed rows with their tenant and device. ``normalize(rows)`` gives
    each an org key and an output line or a reject, in the columns of ``rendered_rows``.
    ``save(rows)`` writes them and returns the measures of every org. ``metrics(measures,
    seconds)`` is called once, after everything is saved.
    """

    load: Callable[[], DataFrame]
    normalize: Callable[[DataFrame], DataFrame]
    save: Callable[[DataFrame], DataFrame]
    metrics: Callable[[DataFrame, int], None]


def save_run(routed: DataFrame, output_path: str, run_time: dt.datetime, max_lines: int = met.DEFAULT_MAX_LINES) -> DataFrame:
    """Write a run's lines and rejects; returns the measures of every org."""
    write_run_files(routed, output_path, run_time, max_lines)
    return met.org_measures(routed, max_lines)


def run_normalization(
    spark: SparkSession,
    inputs: Inputs,
    output_path: str,
    run_time: dt.datetime,
    options: Options | None = None,
    max_lines: int = met.DEFAULT_MAX_LINES,
    metrics_path: str | None = None,
    publishing: Publishing | None = None,
    replace: dict[str, Callable] | None = None,
) -> RunReport:
    """Normalize one input for all tenants and write files, rejects and metric points.

    ``replace`` maps names of stages (see ``JobStages``) to the caller's own.
    """
    options = options or Options()
    publishing = publishing or Publishing()
    metrics_path = metrics_path or default_metrics_path(output_path)

    def publish(measures: DataFrame, seconds: int) -> None:
        points = met.metric_points(measures, **publishing.kwargs())
        run_point = met.run_point(spark, met.RUN_SECONDS, seconds, **publishing.kwargs())
        write_metric_points(points.unionByName(run_point), metrics_path, run_time)

    job = JobStages(**{
        "load": lambda: stages(inputs, options).attributed,
        "normalize": lambda rows: rendered_rows(prepare(rows, inputs.text, options.drop_top_bits, options.proxied), options),
        "save": lambda rows: save_run(rows, output_path, run_time, max_lines),
        "metrics": publish} | (replace or {}))
    start = time.monotonic()
    routed = None
    try:
        routed = job.normalize(job.load()).persist(StorageLevel.MEMORY_AND_DISK)
        measures = job.save(routed)
        seconds = int(time.monotonic() - start)
        job.metrics(measures, seconds)
    except Exception as error:
        try:
            failure = met.run_point(spark, met.RUN_FAILURES, 1.0, **publishing.kwargs())
            write_metric_points(failure, metrics_path, run_time)
        except Exception as report_error:
            error.add_note(f"the failure point could not be written either: {report_error}")
        raise
    finally:
        if routed is not None:
            routed.unpersist()
    return RunReport(output_path, metrics_path, run_time, seconds, options)


def backlog_days(inputs: Inputs) -> Iterator[tuple[dt.datetime, Inputs]]:
    """Each UTC day of a backlog: its midnight and the inputs with that day's rows alone.

    Rows without a time come first, under ``UNDATED``.
    """
    kind = inputs.logs.schema["timestamp"].dataType
    zone = "" if isinstance(kind, TimestampNTZType) else "Z"
    time_of_row = F.col("timestamp")
    # One row per day, however large the backlog.
    day = F.date_from_unix_date(F.floor(epoch_micros(time_of_row, kind) / 86_400_000_000).cast("int"))
    for (day,) in inputs.logs.select(day.alias("day")).distinct().orderBy("day").collect():
        # Plain bounds on the column, so that the scan skips the other days' row groups.
        bounds = [F.lit(f"{d}T00:00:00{zone}").cast(kind) for d in (day, day + dt.timedelta(days=1))] if day else []
        rows = inputs.logs.where((time_of_row >= bounds[0]) & (time_of_row < bounds[1]) if bounds else time_of_row.isNull())
        yield dt.datetime.combine(day, dt.time(), dt.timezone.utc) if day else UNDATED, dataclasses.replace(inputs, logs=rows)


def normalize_backlog(spark: SparkSession, inputs: Inputs, output_path: str, **kwargs) -> list[dt.datetime]:
    """Normalize each UTC day of a backlog as a run of its own, under that day's midnight; returns the runs made.

    A finished day is recorded under ``<output_path>_finished`` and skipped by later calls; a
    day that was stopped part way is redone. Rows without a time form one more run, dated
    ``UNDATED``, which holds rejects only.
    """
    made = []
    for run_time, day_inputs in backlog_days(inputs):
        record = f"{output_path.rstrip('/')}_finished/{run_time:%Y-%m-%d}"
        if path_exists(spark, f"{record}/_SUCCESS"):
            continue
        run_normalization(spark, day_inputs, output_path, run_time, **kwargs)
        spark.range(1, numPartitions=1).write.mode("overwrite").parquet(record)
        made.append(run_time)
    return made


def known_ids_kind(run: str) -> str:
    """The kind of entry that names the ids known to a run, or to a later one that completed it."""
    return f"known ids of {run}"


def publish_run(deliveries: Deliveries, inputs: Inputs, run_time: dt.datetime,
                save: Callable[[DataFrame, str], DataFrame] | None = None, knew: Inputs | None = None,
                completes: dt.datetime | None = None, **kwargs) -> bool:
    """Normalize one input and publish its files in one commit; returns False if the run is published already.

    Until the commit, readers see nothing of the run, so one that was stopped is simply made
    again. ``save(rows, folder)`` may replace how the rows are written. The commit also names a record of the org
    and identity ids that the run knew: those of ``knew``, by default of ``inputs``. A run that
    adds to an earlier run over the same log names that one's time in ``completes``.
    """
    run = run_id(run_time)
    if deliveries.has_run(run):
        return False
    folder, known = deliveries.new_folder(), deliveries.new_record_folder()
    knew = knew or inputs
    knew.tenants.select("orgId").distinct().write.parquet(f"{known}/orgs")
    knew.identities.select("orgId", "originId").distinct().write.parquet(f"{known}/identities")
    replace = {"save": lambda rows: save(rows, folder)} if save else None
    run_normalization(deliveries.spark, inputs, folder, run_time, metrics_path=default_metrics_path(deliveries.root), replace=replace, **kwargs)
    deliveries.publish(run, folder, (LINES, REJECTS), {known_ids_kind(run_id(completes or run_time)): known})
    return True


def replay_text_rejects(spark: SparkSession, output_path: str, run_time: dt.datetime, new_time: dt.datetime,
                        options: Options | None = None, max_lines: int = met.DEFAULT_MAX_LINES) -> None:
    """Repair the category masks of a text-log run's rejects and normalize them again, as the run ``new_time``.

    A mask of ``-`` becomes ``0``, and a leading ``0x`` goes. Rows that pass now become
    lines of their tenant and device; the others are rejects of the new run, with the reason that
    now comes first. The earlier run stays as it is.
    """
    options = options or Options()
    mask = F.col("categories")
    repaired = F.when(mask == "-", "0").otherwise(F.regexp_replace(mask, "^0[xX]", ""))
    tenant = F.col("tenant")
    rejects = read_rejects(spark, output_path, run_time, text=True).drop("reject_reason", "run_date").withColumns({
        "categories": repaired, "tenant": tenant.substr(F.lit(1), F.length(tenant) - len(REJECT_SUFFIX))})
    write_run_files(rendered_rows(prepare(rejects, True, options.drop_top_bits, options.proxied), options),
                    output_path, new_time, max_lines)


def normalize_logs(
    spark: SparkSession,
    logs: str | DataFrame,
    identities: str | DataFrame,
    tenants: str | DataFrame,
    output_path: str,
    run_time: dt.datetime,
    log_format: str = "parquet",
    exclusions: str | DataFrame | None = None,
    **kwargs,
) -> RunReport:
    """The job entry over paths: Parquet logs when ``log_format`` is exactly ``parquet``, else text.

    ``exclusions`` is a path or table of org ids to drop, ``"beside"`` for an
    ``excluded.csv`` next to the identity file, or None for no exclusions. A list
    that is missing or has no ``org_id`` column excludes nothing.
    """
    from tenantdns.operators.identities import exclude_orgs
    from tenantdns.sources import read_log_lines, read_parquet_logs, scan_exclusions, scan_identities, scan_tenants
    from tenantdns.sources import text_log_fields

    text = log_format != "parquet"
    log_df = text_log_fields(read_log_lines(spark, logs)) if text else read_parquet_logs(spark, logs)
    ids = scan_identities(spark, identities)
    if isinstance(exclusions, str) and exclusions == "beside":
        from tenantdns.sources import exclusions_beside

        exclusions = exclusions_beside(identities)
    if exclusions is not None:
        ids = exclude_orgs(ids, scan_exclusions(spark, exclusions))
    inputs = Inputs(log_df, ids, scan_tenants(spark, tenants), text)
    return run_normalization(spark, inputs, output_path, run_time, **kwargs)


# --- packaged runs over a dataset folder ------------------------------------------

def _run(spark, folder, name, text=False, exclusions=False, options=None, **kwargs) -> RunReport:
    inputs = Inputs.from_folder(spark, folder, text=text, exclusions=exclusions)
    return run_normalization(spark, inputs, run_folder(spark, name), DEFAULT_RUN_TIME, options, **kwargs)


def _lines(spark, report: RunReport) -> DataFrame:
    return read_data_lines(spark, report.output_path, report.run_time)


def normalize_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, _run(spark, folder, "normalize_parquet_job"))


def normalize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, _run(spark, folder, "normalize_text_job", text=True))


def normalize_parquet_origin_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, _run(spark, folder, "normalize_parquet_origin_id_job",
                              options=Options(label_mode="origin_id")))


def normalize_text_origin_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, _run(spark, folder, "normalize_text_origin_id_job", text=True,
                              options=Options(label_mode="origin_id")))


def normalize_with_exclusions_job(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, _run(spark, folder, "normalize_with_exclusions_job", exclusions=True))


def normalize_text_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    corrected = Options(clock="24h", drop_top_bits=False, dedupe_tenants=True)
    return _lines(spark, _run(spark, folder, "normalize_text_corrected_job", text=True, options=corrected))


def run_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The run-level elapsed-seconds point of a successful Parquet run."""
    report = _run(spark, folder, "run_metrics_report")
    points = read_metric_points(spark, report.metrics_path, report.run_time)
    name = f"{met.DEFAULT_PREFIX}.{met.RUN_SECONDS}"
    return points.where(F.col("name") == name).select("name", "value", "tenant", "device", "tags")


# --- sinks, reconciliation and reruns -----------------------------------------------

def _routed(spark, folder, text=False, options=None) -> DataFrame:
    return routed_rows(stages(Inputs.from_folder(spark, folder, text=text), options), options)


def write_tenant_logs(spark: SparkSession, folder: str, max_lines: int = met.DEFAULT_MAX_LINES) -> DataFrame:
    """Write the good lines of every tenant and device; return them as read back."""
    out = run_folder(spark, "write_tenant_logs")
    good = _routed(spark, folder).where(F.col("reject_reason").isNull())
    write_run_files(good, out, DEFAULT_RUN_TIME, max_lines)
    return read_data_lines(spark, out, DEFAULT_RUN_TIME)


def write_rejects(spark: SparkSession, folder: str, max_lines: int = met.DEFAULT_MAX_LINES) -> DataFrame:
    """Write every reject as a JSON object under ``<tenant>_failed``; return them as read back."""
    out = run_folder(spark, "write_rejects")
    bad = _routed(spark, folder).where(F.col("reject_reason").isNotNull())
    write_run_files(bad, out, DEFAULT_RUN_TIME, max_lines)
    return read_rejects(spark, out, DEFAULT_RUN_TIME).select(
        "tenant", "device", "run_date", "reject_reason", "timestamp", "handling", "qname", "orgId", "originId",
        "qname_count")


def output_manifest(spark: SparkSession, folder: str, max_lines: int = met.DEFAULT_MAX_LINES, prefix: str | None = None) -> DataFrame:
    """Write good lines in files of at most ``max_lines`` lines and list every file."""
    from tenantdns.sinks import output_manifest as manifest

    out = run_folder(spark, "output_manifest")
    good = _routed(spark, folder).where(F.col("reject_reason").isNull())
    write_run_files(good, out, DEFAULT_RUN_TIME, max_lines)
    return manifest(spark, out, DEFAULT_RUN_TIME, prefix)


def tenant_delivery_summary(spark: SparkSession, folder: str, max_lines: int = met.DEFAULT_MAX_LINES) -> DataFrame:
    """Write good lines in files of at most ``max_lines`` lines; per tenant and device, files, lines and bytes."""
    from tenantdns.sinks.manifest import delivery_summary

    out = run_folder(spark, "tenant_delivery_summary")
    good = _routed(spark, folder).where(F.col("reject_reason").isNull())
    write_run_files(good, out, DEFAULT_RUN_TIME, max_lines)
    return delivery_summary(spark, out, DEFAULT_RUN_TIME)


def reconcile(spark: SparkSession, routed: DataFrame, report: RunReport) -> DataFrame:
    """Per tenant and device: attributed, good and rejected rows against what was read back."""
    return _compare_with_files(spark, _expected_rows(routed), report)


def _expected_rows(routed: DataFrame) -> DataFrame:
    return routed.groupBy("tenant", "device").agg(
        F.count(F.lit(1)).alias("attributed"),
        F.count_if(F.col("reject_reason").isNull()).alias("good"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def _compare_with_files(spark: SparkSession, expected: DataFrame, report: RunReport) -> DataFrame:
    lines = read_data_lines(spark, report.output_path, report.run_time) \
        .groupBy("tenant", "device").agg(F.count(F.lit(1)).alias("lines_read"))
    rejects = read_rejects(spark, report.output_path, report.run_time).select(
        F.expr(f"substring(tenant, 1, length(tenant) - {len(REJECT_SUFFIX)})").alias("tenant"), "device") \
        .groupBy("tenant", "device").agg(F.count(F.lit(1)).alias("rejects_read"))
    joined = expected.join(lines, ["tenant", "device"], "left").join(rejects, ["tenant", "device"], "left")
    lines_read = F.coalesce(F.col("lines_read"), F.lit(0)).alias("lines_read")
    rejects_read = F.coalesce(F.col("rejects_read"), F.lit(0)).alias("rejects_read")
    out = joined.select("tenant", "device", "attributed", "good", "rejected", lines_read, rejects_read)
    ok = ((F.col("good") + F.col("rejected") == F.col("attributed"))
          & (F.col("lines_read") == F.col("good")) & (F.col("rejects_read") == F.col("rejected")))
    return out.select("*", ok.alias("ok"))


def normalize_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job, counting its rows as they are saved, and compare the counts with the files."""
    out, counts = run_folder(spark, "normalize_reconciliation"), run_folder(spark, "expected_rows")

    def save(routed: DataFrame) -> DataFrame:
        _expected_rows(routed).write.parquet(counts)
        return save_run(routed, out, DEFAULT_RUN_TIME)

    report = run_normalization(spark, Inputs.from_folder(spark, folder), out, DEFAULT_RUN_TIME, replace={"save": save})
    return _compare_with_files(spark, spark.read.parquet(counts), report)


def metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write every org's four tagged points as a table for the run; return them as read back."""
    points = met.metric_points(met.org_measures(_routed(spark, folder)))
    path = run_folder(spark, "metric_points")
    write_metric_points(points, path, DEFAULT_RUN_TIME)
    return read_metric_points(spark, path, DEFAULT_RUN_TIME).select(
        "org_key", "name", "value", "tenant", "device", "tags")


def tenant_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge one run's per-org points into a new history twice; the second merge changes nothing."""
    from tenantdns.plans.workspace import shared_folder
    from tenantdns.sinks.metric_table import merge_metric_history, new_history_path

    history = new_history_path(shared_folder(spark))
    points = met.metric_points(met.org_measures(_routed(spark, folder))).checkpoint()
    merge_metric_history(spark, points, history, DEFAULT_RUN_TIME)
    merge_metric_history(spark, points, history, DEFAULT_RUN_TIME)
    return read_metric_points(spark, history).select("run_time", "org_key", "name", "value", "tenant", "device")


def normalize_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Work off the Parquet log day by day; the second call finds every day finished."""
    inputs, out = Inputs.from_folder(spark, folder), run_folder(spark, "normalize_backfill_job")
    normalize_backlog(spark, inputs, out)
    normalize_backlog(spark, inputs, out)
    return read_data_lines(spark, out)


def normalize_custom_stages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job with a load stage of its own, which collapses Parquet and text logs together."""
    inputs, out = Inputs.from_folder(spark, folder), run_folder(spark, "normalize_custom_stages_job")
    lines = spark.read.parquet(TableSet(spark, folder).path("dns_log_lines"))

    def load() -> DataFrame:
        both = inputs.logs.unionByName(text_to_parquet_rows(lines))
        return stages(dataclasses.replace(inputs, logs=both)).attributed

    return _lines(spark, run_normalization(spark, inputs, out, DEFAULT_RUN_TIME, replace={"load": load}))


def replay_text_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text job, then replay its rejects an hour later; returns the recovered lines."""
    report = _run(spark, folder, "replay_text_rejects_job", text=True)
    later = report.run_time + dt.timedelta(hours=1)
    replay_text_rejects(spark, report.output_path, report.run_time, later)
    return read_data_lines(spark, report.output_path, later)


def load_delivered_logs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Parquet job and load its files into a typed table, unparsable lines into another."""
    lines = _lines(spark, _run(spark, folder, "load_delivered_logs_job"))
    return load_delivered(lines, run_folder(spark, "delivered_logs"), run_folder(spark, "delivered_quarantine"))
