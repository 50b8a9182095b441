"""Alerts on origins that ask for a domain on a timer, raised while the log streams in.

The state of a pair of origin and domain is the set of its distinct times, as a late row can
complete a timer or break one. Spark aggregates it; only pairs that a batch touched and that have
times enough for a timer are searched, and their alert, or its withdrawal, goes to the changelog.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantdns.functions.domains import compared_name
from tenantdns.functions.times import epoch_micros
from tenantdns.streaming.changelog import Changelog
from tenantdns.streaming.jobs import StreamPaths, start_stream

PAIR = ("origin_id", "domain")
#: A timer is so many equal gaps in a row, each of ten seconds or more, the longest at most a tenth above the shortest.
GAPS, LEAST_GAP = 5, 10_000_000
NO_TIMER = (0, 0.0)


def earliest_timer(times: np.ndarray) -> tuple[int, float] | None:
    """The last time, in microseconds, and the mean gap in seconds of the first timer among sorted distinct times."""
    gaps = np.diff(times)
    if len(gaps) < GAPS:
        return None
    runs = np.lib.stride_tricks.sliding_window_view(gaps, GAPS)
    shortest = runs.min(axis=1)
    found = np.flatnonzero((shortest >= LEAST_GAP) & (10 * runs.max(axis=1) <= 11 * shortest))
    if not len(found):
        return None
    first = int(found[0])
    return int(times[first + GAPS]), float(times[first + GAPS] - times[first]) / GAPS / 1e6


def _alerts(times: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([earliest_timer(np.sort(t)) or NO_TIMER for t in times], columns=["alert", "period"])


def start_beacon_alerts(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts of all pairs current as the log arrives, in any order."""
    log = Changelog(paths.output, PAIR)
    alerts = F.pandas_udf(_alerts, "alert long, period double")
    times = stream.select(F.col("origin_id").cast("long").alias("origin_id"), compared_name(F.col("qname")).alias("domain"),
                          epoch_micros(F.col("timestamp"), stream.schema["timestamp"].dataType).alias("at")) \
        .where("origin_id IS NOT NULL AND at IS NOT NULL AND domain != ''")

    def write_batch(pairs: DataFrame, batch_id: int) -> None:
        # Times only grow in number, so a pair with too few for a timer has no alert to withdraw either.
        enough = pairs.where(F.size("times") > GAPS)
        log.write(enough.select(*PAIR, alerts("times").alias("found")).select(*PAIR, "found.*"), batch_id)

    pairs = times.groupBy(*PAIR).agg(F.collect_set("at").alias("times"))
    return start_stream(pairs.writeStream.outputMode("update").foreachBatch(write_batch), paths, trigger)


def current_beacon_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """``origin_id, domain, alert_time, period`` of the alerts that hold now."""
    current = Changelog(paths.output, PAIR).current(spark)
    return None if current is None else current.where("period > 0").select(
        *PAIR, F.timestamp_micros("alert").alias("alert_time"), "period")
