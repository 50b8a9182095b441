"""Signs of phishing and of infected devices in the raw query log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.functions.domains import clean_domain, compared_name
from tenantdns.functions.times import epoch_micros


def lookalike_domains(logs: DataFrame) -> DataFrame:
    """``domain, target, domain_queries, target_queries``: names one typed character away from a busier name.

    Names are compared without case (A to Z), outer blanks and final dots. Two names of one
    length that differ in one character are equal without it, and a name with a character too
    many equals the other without it. So each distinct name is joined on a hash of itself
    without each of its characters, and no two names meet that aren't a pair. A key is shared
    by at most as many names as there are characters.
    """
    names = logs.select(compared_name(F.col("qname")).alias("name")).where("name != ''") \
        .groupBy("name").agg(F.count(F.lit(1)).alias("queries"))

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at), F.substring(text, at + 2, F.length(text)))

    cut = names.select("name", "queries", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("at")) \
        .withColumn("key", F.xxhash64(without(F.col("name"), F.col("at"))))
    other = cut.select(F.col("name").alias("name2"), F.col("queries").alias("queries2"), F.col("at").alias("at2"), F.col("key").alias("key2"))
    replaced = cut.join(other, (F.col("key") == F.col("key2")) & (F.col("at") == F.col("at2"))) \
        .where((F.col("queries") < F.col("queries2")) & (without(F.col("name"), F.col("at")) == without(F.col("name2"), F.col("at2"))))
    # Of equal neighbouring characters one is left out, as each gives the same name.
    first_of_run = (F.col("at") == 0) | (F.substring("name", F.col("at") + 1, F.lit(1)) != F.substring("name", F.col("at"), F.lit(1)))
    shorter = names.select(F.col("name").alias("name2"), F.col("queries").alias("queries2"), F.xxhash64("name").alias("key2"))
    added = cut.where(first_of_run).join(shorter, F.col("key") == F.col("key2")) \
        .where((F.col("queries") != F.col("queries2")) & (without(F.col("name"), F.col("at")) == F.col("name2")))
    pair = [F.struct(F.col(f"queries{n}").alias("queries"), F.col(f"name{n}").alias("name")) for n in ("", "2")]
    return replaced.select(*[p.alias(n) for p, n in zip(pair, ("low", "high"), strict=True)]) \
        .unionByName(added.select(F.least(*pair).alias("low"), F.greatest(*pair).alias("high"))) \
        .select(F.col("low.name").alias("domain"), F.col("high.name").alias("target"),
                F.col("low.queries").alias("domain_queries"), F.col("high.queries").alias("target_queries"))


def beaconing_origins(logs: DataFrame, least_times: int = 10) -> DataFrame:
    """``origin_id, domain, times, mean_gap, gap_variation``: how regularly an origin asks for a domain.

    Gaps are the seconds between neighbouring distinct times; their variation is the
    standard deviation over the mean, 0 if below a millionth. Gaps are taken day by day, then
    between one day's last time and the next day's first, so a busy pair is spread over tasks.
    """
    at = epoch_micros(F.col("timestamp"), logs.schema["timestamp"].dataType)
    times = logs.select("origin_id", clean_domain(F.col("qname")).alias("domain"), at.alias("at")) \
        .where("origin_id IS NOT NULL AND at IS NOT NULL AND domain != ''").distinct() \
        .withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    pair = ("origin_id", "domain")
    within = F.col("at") - F.lag("at").over(Window.partitionBy(*pair, "day").orderBy("at"))
    days = times.groupBy(*pair, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("day"))
    gaps = times.select(*pair, within.alias("gap")).unionByName(days.select(*pair, between.alias("gap"))) \
        .where("gap IS NOT NULL").withColumn("gap", F.col("gap") / 1_000_000)
    variation = F.col("deviation") / F.col("mean_gap")
    return gaps.groupBy(*pair).agg((F.count(F.lit(1)) + 1).alias("times"), F.avg("gap").alias("mean_gap"),
                                   F.stddev_pop("gap").alias("deviation")).where(F.col("times") >= least_times) \
        .select(*pair, "times", "mean_gap", F.when(variation < 1e-6, 0.0).otherwise(variation).alias("gap_variation"))
