"""Spread rows over shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone. When a shard is
appended, only the rows that move into it change place: about one in ``shards + 1``.
No ring or lookup table is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row; ``key`` is a column of any type, and all null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in hashes:
            yield pd.Series(jump_hash(part.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (its shard once one more is appended) and ``slot``.

    Slots number the rows of each shard from 0 without gaps. Rows are numbered within
    the input partition that read them and each partition starts where the ones before
    it end, so no task holds a whole shard and a key that repeats endlessly does no harm.
    The rows are first written to the shared folder; pass only the columns you need.
    Repeated rows each get a slot; an empty table gives an empty result. Columns of the
    input named ``shard``, ``grown_shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "grown_shard", "slot")
    placed = stored(rows.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
        shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("place")), "sharding")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("place")
    numbered = placed.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]) \
        .select("row.*", "shard", "grown_shard", (F.col("start") + F.col("nth")).alias("slot"))
