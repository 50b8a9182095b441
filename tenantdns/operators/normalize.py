"""Normalizing attributed rows into output rows, and setting bad rows aside.

A row that cannot be normalized is not an error: it becomes a reject with a
reason, so one bad value never fails a run over many tenants. Every conversion is
guarded by a predicate instead of an exception.

Output rows are ``timeStamp, label, in, out, sum, qname, port, blocked``: the
formatted time, the identity label, the collapsed count three times, the cleaned
domain, port 53 and the 0/1 blocked flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.functions.categories import decode_mask, is_hex_mask
from tenantdns.functions.domains import clean_domain
from tenantdns.functions.keys import org_key
from tenantdns.functions.labels import identity_label, render_line
from tenantdns.functions.times import decode_tai64n, event_time_text
from tenantdns.functions.verdicts import BLOCKING_VERDICTS, PROXY_CATEGORY, PROXY_VERDICTS, blocked_flag
from tenantdns.operators.attribution import ATTRIBUTED_COLUMNS

NORMALIZED_COLUMNS = ("timeStamp", "label", "in", "out", "sum", "qname", "port", "blocked")
DNS_PORT = 53


def int32_count(count: Column) -> Column:
    """A count for a 32-bit column: it wraps around beyond that, where a cast would fail the query."""
    return (F.pmod(count + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def parquet_reject_reason(df: DataFrame, proxied=PROXY_VERDICTS) -> Column:
    """First failing rule of a Parquet row: NULL time, NULL name, or a proxy verdict without categories."""
    return (
        F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("qname").isNull(), F.lit("null_qname"))
        .when(F.col("categories").isNull() & F.col("handling").isin(*proxied), F.lit("bad_categories"))
    )


def text_reject_reason(mask: Column, event_time: Column, qname: Column) -> Column:
    """First failing rule of a text row: bad mask (any verdict), bad time label, NULL name."""
    return (
        F.when(~is_hex_mask(mask), F.lit("bad_categories"))
        .when(event_time.isNull(), F.lit("bad_timestamp"))
        .when(qname.isNull(), F.lit("null_qname"))
    )


def prepare(
    attributed: DataFrame,
    text: bool = False,
    drop_top_bits: bool = True,
    proxied=PROXY_VERDICTS,
) -> DataFrame:
    """The attributed columns plus ``org_key``, ``reject_reason``, ``_event_time`` and ``_cats``.

    For text rows the TAI64N label and the hex mask are decoded here, after
    collapsing, so each distinct raw value is decoded once per collapsed row.
    """
    if text:
        staged = attributed.select(
            "*",
            decode_tai64n(F.col("timestamp")).alias("_event_time"),
            decode_mask(F.col("categories"), drop_top_bits).alias("_cats"),
        )
        reason = text_reject_reason(F.col("categories"), F.col("_event_time"), F.col("qname"))
    else:
        staged = attributed.select("*", F.col("timestamp").alias("_event_time"), F.col("categories").alias("_cats"))
        reason = parquet_reject_reason(staged, proxied)
    return staged.select("*", org_key(F.col("orgId")).alias("org_key"), reason.alias("reject_reason"))


def normalized_fields(prepared: DataFrame, label_mode: str = "type_label", clock: str = "12h",
                      blocking=BLOCKING_VERDICTS, proxied=PROXY_VERDICTS,
                      proxy_category: int = PROXY_CATEGORY) -> list[Column]:
    """Column expressions of the eight output fields over prepared rows."""
    count = F.col("qname_count").cast("bigint")
    return [
        event_time_text(F.col("_event_time"), prepared.schema["_event_time"].dataType, clock).alias("timeStamp"),
        identity_label(F.col("originTypeId"), F.col("label"), F.col("originId"), label_mode).alias("label"),
        count.alias("in"),
        count.alias("out"),
        count.alias("sum"),
        clean_domain(F.col("qname")).alias("qname"),
        F.lit(DNS_PORT).alias("port"),
        blocked_flag(F.col("handling"), F.col("_cats"), blocking, proxied, proxy_category).alias("blocked"),
    ]


def normalize_events(
    attributed: DataFrame,
    text: bool = False,
    label_mode: str = "type_label",
    clock: str = "12h",
    drop_top_bits: bool = True,
    **rules,
) -> DataFrame:
    """Good attributed rows as ``org_key`` plus the eight normalized columns.

    ``rules`` may override ``blocking``, ``proxied`` and ``proxy_category`` of the
    blocked flag.
    """
    prepared = prepare(attributed, text, drop_top_bits, rules.get("proxied", PROXY_VERDICTS))
    good = prepared.where(F.col("reject_reason").isNull())
    return good.select("org_key", *normalized_fields(good, label_mode, clock, **rules))


def split_rejects(attributed: DataFrame, text: bool = False) -> DataFrame:
    """Rejected attributed rows: ``org_key``, ``reject_reason`` and the nine raw columns."""
    prepared = prepare(attributed, text)
    bad = prepared.where(F.col("reject_reason").isNotNull())
    return bad.select("org_key", "reject_reason", *ATTRIBUTED_COLUMNS)


def render_lines(normalized: DataFrame) -> DataFrame:
    """``org_key`` and the comma-joined output line of each normalized row."""
    return normalized.select("org_key", render_line(*[F.col(c) for c in NORMALIZED_COLUMNS]).alias("line"))


def line_of(prepared: DataFrame, label_mode: str = "type_label", clock: str = "12h", **rules) -> Column:
    """The rendered line of a good prepared row, NULL for a reject."""
    fields = normalized_fields(prepared, label_mode, clock, **rules)
    return F.when(F.col("reject_reason").isNull(), render_line(*fields))


def reject_payload(prepared: DataFrame) -> Column:
    """One JSON object with the reason and the nine raw columns; times in UTC."""
    cols = [F.col("reject_reason")] + [F.col(c) for c in ATTRIBUTED_COLUMNS]
    options = {"timeZone": "UTC", "ignoreNullFields": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.to_json(F.struct(*cols), options)
