"""A manifest of written data files with their delivery keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.sinks.files import LINES, _utc, read_data_lines, read_files


def _uuid_from(path_col):
    h = F.md5(path_col)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def output_manifest(spark: SparkSession, output_path: str, run_time: dt.datetime,
                    prefix: str | None = None) -> DataFrame:
    """One row per data file of a run: path, folders, line count and delivery key.

    The key has the form ``[prefix/]tenant/device/norm/<run_date>/ls.s3.<id>.<time>.part0.txt.gz``
    where the id is derived from the file's path (so it differs between files and
    is stable across reads) and the time is the run time as ``yyyy-MM-dd'T'HH.mm`` UTC.
    """
    lines = read_data_lines(spark, output_path, run_time, with_path=True)
    files = lines.groupBy("path", "tenant", "device", "run_date").agg(F.count(F.lit(1)).alias("lines"))
    stamp = _utc(run_time).strftime("%Y-%m-%dT%H.%M")
    name = F.concat(F.lit("ls.s3."), _uuid_from(F.col("path")), F.lit(f".{stamp}.part0.txt.gz"))
    parts = [F.col("tenant"), F.col("device"), F.lit("norm"), F.col("run_date"), name]
    if prefix:
        parts.insert(0, F.lit(prefix))
    return files.select("path", "tenant", "device", "run_date", "lines", F.concat_ws("/", *parts).alias("delivery_key"))


def delivery_summary(spark: SparkSession, output_path: str, run_time: dt.datetime) -> DataFrame:
    """Per tenant and device of a run: data files, lines, and compressed bytes on storage.

    File sizes come from the scan's file metadata, taken once per file before
    summing, so a file's size is not counted once per line.
    """
    lines = _lines_with_size(spark, output_path, run_time)
    files = lines.groupBy("tenant", "device", "path").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("_bytes").alias("_bytes"))
    return files.groupBy("tenant", "device").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_bytes").cast("bigint").alias("compressed_bytes"))


def _lines_with_size(spark: SparkSession, output_path: str, run_time: dt.datetime) -> DataFrame:
    df = read_files(spark, output_path, run_time, LINES)
    return df.select("tenant", "device", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_size").alias("_bytes"))
