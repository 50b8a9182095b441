"""A collapsed log that is kept between calls and updated day by day.

Each UTC day has its own folder of collapsed rows. A delivery of a day replaces that folder, so
a corrected day takes its earlier counts and times with it, and delivering a day twice
changes nothing. The log as a whole is the days' rows added up by key: it
reads collapsed rows only, never the logs of days that were delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.functions.times import epoch_micros
from tenantdns.operators.collapse import COLLAPSE_KEYS
from tenantdns.plans.workspace import folder_names

COLLAPSED_COLUMNS = (*COLLAPSE_KEYS, "timestamp", "qname_count")


class CollapsedStore:
    """The collapsed log stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def deliver(self, logs: DataFrame) -> None:
        """Take all rows of one or more days, in the columns of the log; rows without a time are a day of their own."""
        day = F.date_from_unix_date(F.floor(epoch_micros(F.col("timestamp"), logs.schema["timestamp"].dataType) / 86_400_000_000).cast("int"))
        days = logs.withColumn("day", F.coalesce(day.cast("string"), F.lit("none"))).groupBy("day", *COLLAPSE_KEYS).agg(
            F.max("timestamp").alias("timestamp"), F.count("qname").alias("qname_count"))
        # A large day is spread over several files, a small one has one.
        days.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def collapsed(self) -> DataFrame:
        """``handling, categories, qname, origin_id, timestamp, qname_count`` over all days delivered so far."""
        if not any(n.startswith("day=") for n in folder_names(self.spark, self.path)):
            raise FileNotFoundError(f"nothing was delivered to {self.path}")
        return self.spark.read.parquet(self.path).groupBy(*COLLAPSE_KEYS).agg(
            F.max("timestamp").alias("timestamp"), F.sum("qname_count").alias("qname_count"))
