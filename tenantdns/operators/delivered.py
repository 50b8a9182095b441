"""Reading delivered output lines back into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Time on a 12-hour clock, label with a bar, three counts, domain, port and flag. A label may
# hold commas, so the fields after it are found from the end of the line.
DELIVERED_LINE = (r"(?s)^(-?\d+-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])T(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d),"
                  r"([^|]*)\|(.*),(-?\d+),-?\d+,-?\d+,([^,]*),53,([01])\z")


def parse_delivered(lines: DataFrame) -> DataFrame:
    """``tenant, device, run_date, line`` and the line's typed fields; ``queries`` is NULL where it can't be parsed."""
    def field(n: int):
        return F.regexp_extract("line", DELIVERED_LINE, n)

    return lines.select(
        "tenant", "device", "run_date", "line", field(1).alias("event_time"), field(2).alias("origin_type"),
        field(3).alias("origin_label"), field(4).try_cast("bigint").alias("queries"), field(5).alias("domain"),
        field(6).try_cast("int").alias("blocked"))


def load_delivered(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the lines that parse as a typed table, and the others unchanged to a quarantine table; returns the first."""
    parsed = parse_delivered(lines)
    parsed.where(F.col("queries").isNotNull()).drop("line").write.parquet(table_path)
    parsed.where(F.col("queries").isNull()).select("tenant", "device", "run_date", "line").write.parquet(quarantine_path)
    return lines.sparkSession.read.parquet(table_path)
