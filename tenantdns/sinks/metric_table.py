"""Metric point tables: one run's points, and a lasting history merged by key."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.sinks.files import _utc, run_id

HISTORY_KEY = ("run_time", "org_key", "name")


def _stamped(points: DataFrame, run_time: dt.datetime) -> DataFrame:
    return points.select(
        F.lit(_utc(run_time)).cast("timestamp").alias("run_time"), "org_key", "name", "value", "tenant", "device",
        "tags", F.lit(run_id(run_time)).alias("run"))


def write_metric_points(points: DataFrame, metrics_path: str, run_time: dt.datetime) -> None:
    """Write one run's points as Parquet under ``run=<run id>``, replacing that run only."""
    (_stamped(points, run_time).hint("rebalance").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(metrics_path))


def read_metric_points(spark: SparkSession, metrics_path: str, run_time: dt.datetime | None = None) -> DataFrame:
    df = spark.read.option("basePath", metrics_path).parquet(metrics_path)
    if run_time is not None:
        df = df.where(F.col("run") == run_id(run_time))
    return df.drop("run")


def merge_metric_history(spark: SparkSession, points: DataFrame, history_path: str,
                         run_time: dt.datetime) -> str:
    """Merge one run's points into a history table keyed by (run_time, org_key, name).

    Points whose key exists replace the stored row; new keys are inserted; rows
    of other runs stay. Only the run's own partition is rewritten: its current
    rows are reduced to the keys the new points don't cover, checkpointed to the
    session's reliable checkpoint folder (so the rewrite never reads what it is
    replacing), and written back together with the new points.
    """
    new = _stamped(points, run_time)
    rid = run_id(run_time)
    try:
        current = spark.read.option("basePath", history_path).parquet(history_path).where(F.col("run") == rid)
        current = current.select(*new.columns)
    except AnalysisException:  # no history yet
        current = None
    if current is not None:
        keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in HISTORY_KEY])
        same = [current[k].eqNullSafe(keys[f"_k_{k}"]) for k in HISTORY_KEY]
        kept = current.join(keys, same[0] & same[1] & same[2], "left_anti")
        merged = kept.unionByName(new).checkpoint(eager=True)
    else:
        merged = new
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run").parquet(history_path))
    return history_path


def new_history_path(root: str) -> str:
    return f"{root.rstrip('/')}/metric_history-{uuid.uuid4().hex}"
