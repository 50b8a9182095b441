"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source; target over size is the source's repetition rate. Each
document is emitted ``floor(rate)`` times plus one more copy with a probability equal
to the fraction, drawn from a seeded hash of its row, so a rerun draws the same copies.
Everything is DataFrame work on narrow rows: one sum per source with partial
aggregation, and one join back on the source, whose skew adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import free_name, stored


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in code point order, null last, take the weights in turn. Together the
    targets make ``share`` times all sizes; none goes beyond ``most`` times its source,
    and what it can't take goes to the others by weight. That fixed point is reached at
    once: sources are full in order of ``size / weight``, and the level of the rest
    follows from running sums. The running sums see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level (words per unit of weight) if this source and all behind it in the order were open.
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    ranked = ranked.withColumn("level", level)
    open_here = F.col("level") * F.col("weight") <= F.col("limit")
    # The first open source in the order above decides, also among sources that fill up together.
    final = F.min(F.when(open_here, F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "level"))) \
        .over(everything)["level"]
    return ranked.select("source", "source_size", F.coalesce(
        F.least(F.col("limit"), final * F.col("weight")), F.col("limit")).alias("target"))


def with_copies(documents: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``documents`` with ``mix_size, mix_source_size, mix_target, mix_copies``: how often the mix holds each.

    Documents of no words are never emitted; a null source is a source of its own. The
    draw depends on ``key`` and the seed, so rows of one key are thinned alike, null keys too. Input columns of those names are replaced.
    """
    documents = documents.drop("mix_size", "mix_source_size", "mix_target", "mix_copies").withColumn("mix_size", size)
    targets = source_targets(documents.select(F.col(source).alias("source"), F.col("mix_size").alias("size")),
                             weights, share, most)
    name = free_name(documents, "mix_source")
    # Written first, so that the join knows how small they are and need not move the documents.
    targets = stored(targets.select(F.col("source").alias(name), F.col("source_size").alias("mix_source_size"),
                                    F.col("target").alias("mix_target")), "mix-targets")
    joined = documents.join(targets, documents[source].eqNullSafe(targets[name])).drop(name)
    rate = F.when(F.col("mix_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    # 53 bits of the hash make a number in [0, 1).
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    extra = (draw < rate - F.floor(rate)).cast("long")
    return joined.withColumn("mix_copies", F.floor(rate) + extra)


def mix_sources(documents: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed corpus: the columns of ``documents``, one row per emitted copy; options as in ``with_copies``."""
    mixed = with_copies(documents, size, **options).where("mix_copies > 0")
    name = free_name(mixed, "mix_copy")
    return mixed.withColumn(name, F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))) \
        .select(*documents.columns)
