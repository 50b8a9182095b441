"""Per-tenant gzip text files of output lines and rejects.

Layout under the output root::

    run_date=<yyyy-MM-dd>/run=<run id>/kind=lines/tenant=<tenant>/device=<device>/part-*.txt.gz
    run_date=<yyyy-MM-dd>/run=<run id>/kind=rejects/tenant=<tenant>_failed/device=<device>/part-*.txt.gz

Data files hold one output line per row; reject files one JSON object per row. The
kind keeps lines of a tenant named ``x_failed`` apart from the rejects of ``x``.
Both are written by one Spark job and appear once it is done. A run has one folder,
which a rerun replaces whole, tenants that no longer have rows included; other runs,
even on the same date, are untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantdns.sinks.text_files import write_text_files

REJECT_SUFFIX = "_failed"
LINES, REJECTS = "lines", "rejects"
PARTITIONS = ("kind", "tenant", "device")
FILE_SCHEMA = "value STRING, kind STRING, tenant STRING, device STRING, run_date STRING, run STRING"

REJECT_SCHEMA = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("handling", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("qname", T.StringType()),
    T.StructField("orgId", T.StringType()),
    T.StructField("originTypeId", T.StringType()),
    T.StructField("originId", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("qname_count", T.LongType()),
])


def _utc(run_time: dt.datetime) -> dt.datetime:
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=dt.timezone.utc)
    return run_time.astimezone(dt.timezone.utc)


def run_date(run_time: dt.datetime) -> str:
    return _utc(run_time).strftime("%Y-%m-%d")


def run_id(run_time: dt.datetime) -> str:
    """Folder name of one run: its UTC run time to the microsecond."""
    return _utc(run_time).strftime("%Y%m%dT%H%M%S%fZ")


def write_run_files(routed: DataFrame, output_path: str, run_time: dt.datetime,
                    max_lines: int = 1_000_000) -> None:
    """Write good lines and rejects of one run, at most ``max_lines`` per file.

    ``routed`` has ``tenant, device, reject_reason, payload``. Rows are rebalanced
    on the partition columns so each tenant and device is written by few tasks;
    adaptive execution splits a tenant too large for one task into several.
    """
    write_file_rows(file_rows(routed).hint("rebalance", *PARTITIONS), output_path, run_time, max_lines)


def file_rows(routed: DataFrame) -> DataFrame:
    """``kind, tenant, device, value``: what each routed row adds to which folder."""
    good = F.col("reject_reason").isNull()
    return routed.select(
        F.when(good, LINES).otherwise(REJECTS).alias("kind"),
        F.when(good, F.col("tenant")).otherwise(F.concat(F.col("tenant"), F.lit(REJECT_SUFFIX))).alias("tenant"),
        "device",
        F.col("payload").alias("value"),
    )


def write_file_rows(rows: DataFrame, output_path: str, run_time: dt.datetime, max_lines: int = 1_000_000) -> None:
    """Write ``file_rows`` as one run, each task its own files, and replace what the run had."""
    write_text_files(rows, f"{output_path.rstrip('/')}/run_date={run_date(run_time)}/run={run_id(run_time)}", PARTITIONS, max_lines)


def read_files(spark: SparkSession, output_path: str, run_time: dt.datetime | None, kind: str) -> DataFrame:
    """The files of one kind, of one run or of all."""
    df = spark.read.schema(FILE_SCHEMA).option("pathGlobFilter", "*.txt.gz").text(output_path).where(F.col("kind") == kind)
    if run_time is not None:
        df = df.where((F.col("run") == run_id(run_time)) & (F.col("run_date") == run_date(run_time)))
    return df


def read_data_lines(spark: SparkSession, output_path: str, run_time: dt.datetime | None = None,
                    with_path: bool = False) -> DataFrame:
    """Written output lines: ``tenant, device, run_date, line`` (folder values as text)."""
    df = read_files(spark, output_path, run_time, LINES)
    cols = ["tenant", "device", "run_date", F.col("value").alias("line")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("path"))
    return df.select(*cols)


def merge_data_files(lines: DataFrame, merged_path: str, max_lines: int = 1_000_000) -> None:
    """Write the lines (see ``read_data_lines``) to a new folder, in few full files per tenant, device and date.

    A file holds at most ``max_lines`` lines, and no folder has more than twice the fewest files
    that allows. ``Deliveries.merge`` puts them in the place of the files that the lines come from.
    """
    folders = ["run_date", "tenant", "device"]
    # Opening very many small files takes most of the time, so it is done once for both the counts and the lines.
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    files = lines.groupBy(*[F.col(c).alias(f"{c}_") for c in folders]) \
        .agg(F.ceil(F.count(F.lit(1)) / int(max_lines)).alias("files"))
    # Lines are dealt out in turn, so a folder's tasks get about the same number, however large it is.
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in folders]
    dealt = lines.withColumn("nth", F.monotonically_increasing_id()).join(files, same) \
        .withColumn("file", F.col("nth") % F.col("files"))
    merged = dealt.repartition(*folders, "file") \
        .select("run_date", F.lit("merged").alias("run"), F.lit(LINES).alias("kind"), "tenant", "device", F.col("line").alias("value"))
    try:
        write_text_files(merged, merged_path, ("run_date", "run", *PARTITIONS), max_lines, mode="errorifexists")
    finally:
        lines.unpersist()


def reject_object(payload: Column) -> Column:
    """The reason and raw columns of a written reject."""
    return F.from_json(payload, REJECT_SCHEMA)


def read_rejects(spark: SparkSession, output_path: str, run_time: dt.datetime | None = None,
                 text: bool = False) -> DataFrame:
    """Written reject objects with their folder values.

    For Parquet-log rejects ``timestamp`` is parsed back into a time; rejects of
    text logs keep their raw TAI64N label.
    """
    df = read_files(spark, output_path, run_time, REJECTS)
    parsed = df.select("tenant", "device", "run_date", reject_object(F.col("value")).alias("r")) \
        .select("tenant", "device", "run_date", "r.*")
    if text:
        return parsed
    return parsed.withColumn("timestamp", F.try_to_timestamp(F.col("timestamp")))
