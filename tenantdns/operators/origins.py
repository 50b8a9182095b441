"""Choosing the most specific origin among a record's candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Origin types from most to least specific (network first, organization late).
ORIGIN_TYPE_PRIORITY = (36, 34, 9, 11, 7, 5, 19, 24, 3, 15, 28, 30, 21, 13, 32, 1, 17, 22, 26)
UNKNOWN_TYPE = "unknown_type"
NO_CANDIDATES = "no_candidates"


def _pick(ranked: DataFrame) -> DataFrame:
    """Top candidate per record by (rank, pos); any unranked candidate voids the record.

    ``min_by`` keeps one running minimum per record and task, so a record with
    many candidates never gathers them in one place.
    """
    agg = ranked.groupBy("record_id").agg(
        F.max(F.col("_rank").isNull().cast("int")).alias("_unknown"),
        F.min_by("origin_id", F.struct("_rank", "pos")).alias("_origin"),
    )
    unknown = F.col("_unknown") == 1
    return agg.select(
        "record_id",
        F.when(~unknown, F.col("_origin")).alias("origin_id"),
        F.when(unknown, F.lit(UNKNOWN_TYPE)).alias("reason"),
    )


def resolve_origin(candidates: DataFrame, priority=ORIGIN_TYPE_PRIORITY) -> DataFrame:
    """``record_id, origin_id, reason`` by a fixed priority list of origin types."""
    position = F.array_position(F.array(*[F.lit(t) for t in priority]), F.col("type_id").cast("int"))
    ranked = candidates.select("record_id", "pos", "origin_id", F.when(position > 0, position).alias("_rank"))
    return _pick(ranked)


def resolve_origin_by_table(candidates: DataFrame, origin_types: DataFrame) -> DataFrame:
    """As ``resolve_origin``, ranking types by the catalog's ``granularity`` (lower first)."""
    types = origin_types.select(F.col("type_id").cast("bigint").alias("_type"), F.col("granularity").alias("_rank"))
    ranked = candidates.join(types, candidates["type_id"].cast("bigint") == types["_type"], "left") \
        .select("record_id", "pos", "origin_id", "_rank")
    return _pick(ranked)


def resolve_origin_lists(records: DataFrame, priority=ORIGIN_TYPE_PRIORITY) -> DataFrame:
    """``record_id, origin_id, reason`` from records that carry ``candidates``, a list of ``origin_id, type_id``.

    Ties go to the earlier candidate. An empty or NULL list has no origin.
    """
    order = F.array(*[F.lit(t) for t in priority])
    ranked = F.transform("candidates", lambda c, i: F.struct(
        F.coalesce(F.array_position(order, c["type_id"].cast("int")), F.lit(0)).alias("rank"), i.alias("i"), c["origin_id"].alias("origin_id")))
    # Unknown types rank 0, so the least candidate tells whether there is one.
    best = F.array_min("ranked")
    return records.select("record_id", ranked.alias("ranked")).select("record_id", best.alias("best")).select(
        "record_id", F.when(F.col("best.rank") > 0, F.col("best.origin_id")).alias("origin_id"),
        F.when(F.col("best").isNull(), NO_CANDIDATES).when(F.col("best.rank") == 0, UNKNOWN_TYPE).alias("reason"))
