"""Attributing collapsed queries to the identities that asked them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantdns.functions.keys import parse_int64

ATTRIBUTED_COLUMNS = (
    "timestamp", "handling", "categories", "qname",
    "orgId", "originTypeId", "originId", "label", "qname_count",
)


def identity_keys(identities: DataFrame, integral: bool = True) -> DataFrame:
    """Identities with ``_origin_key``, the join key on the log's ``origin_id``.

    For integral log ids, ``originId`` is read as a 64-bit decimal integer with
    surrounding blanks ignored; ids such as ``n/a`` get NULL and match nothing.
    For text log ids the strings are compared as they are.
    """
    key = parse_int64(F.col("originId")) if integral else F.col("originId")
    return identities.select("*", key.alias("_origin_key")).where(F.col("_origin_key").isNotNull())


def attribute_events(collapsed: DataFrame, enrolled: DataFrame, carry: tuple[str, ...] = (),
                     placed: tuple[str, ...] = ()) -> DataFrame:
    """Join collapsed queries to enrolled identities on ``origin_id``.

    ``carry`` names collapsed columns to keep as ``_key_<name>`` (the streaming
    normalizer keeps the raw collapse key this way) and ``placed`` identity columns
    to keep as they are. An identity present n times
    yields n rows, and an origin listed under two orgs
    yields one row per org. Unmatched queries are dropped (``unattributed_origins``
    reports them). The join is left to adaptive execution: the identity side is
    broadcast when its measured size allows, and skewed origins (a busy egress
    address) are split across tasks by the skew-join rule otherwise.
    """
    integral = isinstance(collapsed.schema["origin_id"].dataType, T.IntegralType)
    ids = identity_keys(enrolled, integral)
    left = collapsed.where(F.col("origin_id").isNotNull())
    joined = left.join(ids, left["origin_id"] == ids["_origin_key"], "inner")
    collapsed_side = ("timestamp", "handling", "categories", "qname", "qname_count")
    cols = [left[c] if c in collapsed_side else ids[c] for c in ATTRIBUTED_COLUMNS]
    extra = [left[c].alias(f"_key_{c}") for c in carry]
    return joined.select(*cols, *extra, *[ids[c] for c in placed])
