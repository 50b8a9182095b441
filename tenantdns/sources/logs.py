"""DNS log readers: Parquet query logs and space-delimited text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantdns.functions.keys import parse_int64

# The five log columns the normalizer uses, in the order it reads them.
LOG_COLUMNS = ("timestamp", "handling", "categories", "qname", "origin_id")

# Text logs have at least 14 space-separated fields; later ones are ignored.
TEXT_FIELD_COUNT = 14
TEXT_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(TEXT_FIELD_COUNT)])
# CSV options for one log line: single spaces separate fields, '"' opens a quoted run.
TEXT_OPTIONS = {"sep": " ", "header": "false", "quote": '"', "mode": "PERMISSIVE"}


def _check_log_schema(df: DataFrame) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in LOG_COLUMNS if c not in fields]
    if missing:
        raise ValueError(f"DNS log is missing column(s): {', '.join(missing)}")
    checks = {
        "timestamp": isinstance(fields["timestamp"], (T.TimestampType, T.TimestampNTZType)),
        "handling": isinstance(fields["handling"], T.StringType),
        "categories": isinstance(fields["categories"], T.ArrayType)
        and isinstance(fields["categories"].elementType, T.IntegralType),
        "qname": isinstance(fields["qname"], T.StringType),
        "origin_id": isinstance(fields["origin_id"], (T.IntegralType, T.StringType)),
    }
    bad = [f"{c} ({fields[c].simpleString()})" for c, ok in checks.items() if not ok]
    if bad:
        raise ValueError(f"DNS log column(s) of unusable type: {', '.join(bad)}")


def read_parquet_logs(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read Parquet DNS logs (a path, folder or an already filtered DataFrame).

    Keeps ``timestamp, handling, categories, qname, origin_id``; other columns are
    pruned at the scan. ``origin_id`` keeps its input type, integral or text. A
    missing column fails with an error that names it.
    """
    df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    _check_log_schema(df)
    cats = F.col("categories")
    if df.schema["categories"].dataType.elementType != T.IntegerType():
        cats = cats.cast("array<int>")
    return df.select("timestamp", "handling", cats.alias("categories"), "qname", "origin_id")


def parse_text_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split raw log lines into the 14 text fields ``_c0`` .. ``_c13``.

    Uses Spark's CSV parser with a space separator: a field opening with '"' runs
    to the next '"' or the line end, an empty field is NULL, missing fields are
    NULL and fields past the fourteenth are dropped. No types are inferred.
    """
    parsed = F.from_csv(F.col(column), TEXT_SCHEMA.simpleString(), TEXT_OPTIONS)
    return lines.select(parsed.alias("_f")).select("_f.*")


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless space-separated log files (plain or compressed) as 14 text fields, blank lines too."""
    return parse_text_lines(spark.read.text(path))


def read_log_lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Text log fields from files, or from a table (or DataFrame) with one line per row."""
    if isinstance(source, DataFrame):
        return parse_text_lines(source)
    if source.rstrip("/").endswith(".parquet"):
        return parse_text_lines(spark.read.parquet(source))
    return read_text_logs(spark, source)


def text_log_fields(fields: DataFrame) -> DataFrame:
    """Name the five text-log fields the normalizer uses.

    ``timestamp`` is field 0 (the raw TAI64N label), ``handling`` field 5,
    ``origin_id`` field 6 read as a 64-bit integer (NULL if it is not one),
    ``qname`` field 8 and ``categories`` field 13 (the raw hex mask).
    """
    return fields.select(
        F.col("_c0").alias("timestamp"),
        F.col("_c5").alias("handling"),
        parse_int64(F.col("_c6")).alias("origin_id"),
        F.col("_c8").alias("qname"),
        F.col("_c13").alias("categories"),
    )
