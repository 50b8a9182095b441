"""Routing rows to the tenant and device of their org."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_TENANT = "unknown"


def route(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``tenant`` and ``device`` for each row's ``org_key``.

    An org missing from the directory goes to tenant ``unknown`` with its org key
    as the device. The directory has one row per org; adaptive execution
    broadcasts it when its measured size allows.
    """
    joined = rows.join(directory, "org_key", "left")
    tenant = F.coalesce(F.col("tenant"), F.lit(UNKNOWN_TENANT))
    device = F.coalesce(F.col("device"), F.col("org_key").cast("string"))
    others = [c for c in rows.columns if c != "org_key"]
    return joined.select("org_key", tenant.alias("tenant"), device.alias("device"), *others)
