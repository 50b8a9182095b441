"""Rendering Parquet log rows as text lines, for checking the two input paths agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.functions.times import tai64n_label


def categories_hex(categories: Column) -> Column:
    """Lowercase hex of the sum of 2**c over the distinct non-negative ids; '0' if none.

    Built in words of 64 bits, most significant first, since masks outgrow one.
    """
    ids = F.filter(categories, lambda c: c.isNotNull() & (c >= 0))
    top = F.floor(F.array_max(ids) / 64).cast("int")

    def word(w: Column) -> Column:
        bits = F.aggregate(ids, F.lit(0).cast("bigint"), lambda acc, c: acc.bitwiseOR(
            F.when(F.floor(c / 64) == w, F.call_function("shiftleft", F.lit(1).cast("bigint"), (c % 64).cast("int"))).otherwise(F.lit(0).cast("bigint"))))
        return F.lpad(F.lower(F.hex(bits)), 16, "0")

    words = F.array_join(F.transform(F.sequence(top, F.lit(0), F.lit(-1)), word), "")
    return F.when(categories.isNull(), F.lit("-")).when(F.size(ids) == 0, F.lit("0")).otherwise(F.ltrim(words, F.lit("0")))


def as_text_lines(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with a time and a name without spaces, and one 14-field text line for each.

    Returns ``(lines, rows)``: the lines as a ``value`` column and the Parquet rows
    they were rendered from.
    """
    dtype = logs.schema["timestamp"].dataType
    rows = logs.where(F.col("timestamp").isNotNull() & ~F.coalesce(F.col("qname").contains(" "), F.lit(False)))

    def field(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("-"))

    dash = F.lit("-")
    fields = [tai64n_label(F.col("timestamp"), dtype), dash, dash, dash, dash, field(F.col("handling")),
              field(F.col("origin_id")), dash, field(F.col("qname")), dash, dash, dash, dash,
              categories_hex(F.col("categories"))]
    return rows.select(F.concat_ws(" ", *fields).alias("value")), rows


def format_parity(logs: DataFrame, identities: DataFrame, tenants: DataFrame) -> DataFrame:
    """Output lines whose number of copies differs between the Parquet rows and their text rendering.

    Both forms go through the whole normalizer (collapse, enrolment,
    attribution, normalization) with the same identities and tenants; the line
    counts per (org_key, line) are compared with a full outer join.
    """
    from tenantdns.operators import normalize as norm
    from tenantdns.plans.pipeline import Inputs, stages
    from tenantdns.sources import parse_text_lines, text_log_fields

    lines, rows = as_text_lines(logs)
    parquet = norm.render_lines(norm.normalize_events(stages(Inputs(rows, identities, tenants)).attributed))
    text_inputs = Inputs(text_log_fields(parse_text_lines(lines)), identities, tenants, text=True)
    text = norm.render_lines(norm.normalize_events(stages(text_inputs).attributed, text=True))
    pc = parquet.groupBy("org_key", "line").agg(F.count(F.lit(1)).alias("parquet_count"))
    tc = text.groupBy("org_key", "line").agg(F.count(F.lit(1)).alias("text_count"))
    both = pc.join(tc, ["org_key", "line"], "full")
    p = F.coalesce(F.col("parquet_count"), F.lit(0))
    t = F.coalesce(F.col("text_count"), F.lit(0))
    return both.where(p != t).select("org_key", "line", p.alias("parquet_count"), t.alias("text_count"))
