"""Collapsing repeated queries.

There is no time bucket: the whole input collapses to one row per raw key, with
the latest time and the number of non-NULL names. Keys are compared raw, so
``a.com`` and ``a.com.`` (or masks ``e`` and ``0e``) stay apart. Spark aggregates
partially in every map task before the shuffle, so a hot origin or domain sends at
most one row per key and task across the network.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLAPSE_KEYS = ("handling", "categories", "qname", "origin_id")


def collapse_events(logs: DataFrame) -> DataFrame:
    """One row per (handling, categories, qname, origin_id) with ``timestamp`` and ``qname_count``.

    Works for both log forms: on Parquet logs ``timestamp`` is the latest time, on
    text logs it is the greatest raw TAI64N label (decoded only after collapsing).
    """
    return logs.groupBy(*COLLAPSE_KEYS).agg(
        F.max("timestamp").alias("timestamp"),
        F.count("qname").alias("qname_count"),
    )
