"""Checks and conversions of raw text log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.functions.categories import decode_mask, decode_mask_full
from tenantdns.functions.keys import parse_int64
from tenantdns.functions.times import decode_tai64n
from tenantdns.sources.logs import TEXT_FIELD_COUNT, parse_text_lines

# A quoted run: a field opening with '"' up to the next '"' or the line end.
_QUOTED_RUN = r'(^| )"[^"]*("|$)'


def field_count(value: Column) -> Column:
    """Number of space-separated fields, a quoted run counting as one."""
    unquoted = F.regexp_replace(value, _QUOTED_RUN, "$1q")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, " ", "")) + 1).cast("int")


def audit_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Per line: field count and the defects that make it unusable, ``ok`` when none."""
    parsed = lines.select(F.col(column).alias("value"),
                          F.from_csv(F.col(column), parse_text_schema(), {"sep": " "}).alias("_f"))
    checks = parsed.select(
        "value",
        field_count(F.col("value")).alias("n_fields"),
        decode_tai64n(F.col("_f._c0")).isNull().alias("bad_time"),
        decode_mask(F.col("_f._c13")).isNull().alias("bad_mask"),
        parse_int64(F.col("_f._c6")).isNull().alias("bad_origin"),
    )
    short = F.col("n_fields") < TEXT_FIELD_COUNT
    ok = ~(short | F.col("bad_time") | F.col("bad_mask") | F.col("bad_origin"))
    return checks.select("value", "n_fields", short.alias("short"), "bad_time", "bad_mask", "bad_origin",
                         ok.alias("ok"))


def audit_with_quarantine(lines: DataFrame, quarantine_path: str, column: str = "value") -> DataFrame:
    """Audit every line and write the lines that are not ok, unchanged, to a Parquet table."""
    audited = audit_lines(lines, column)
    audited.where(~F.col("ok")).select("value").write.parquet(quarantine_path)
    return audited


def parse_text_schema() -> str:
    return ", ".join(f"_c{i} STRING" for i in range(TEXT_FIELD_COUNT))


def text_to_parquet_rows(lines: DataFrame, column: str = "value") -> DataFrame:
    """Text log lines in the Parquet log schema: decoded times, full category lists."""
    f = parse_text_lines(lines, column)
    return f.select(
        decode_tai64n(F.col("_c0")).alias("timestamp"),
        F.col("_c5").alias("handling"),
        decode_mask_full(F.col("_c13")).alias("categories"),
        F.col("_c8").alias("qname"),
        parse_int64(F.col("_c6")).alias("origin_id"),
    )
