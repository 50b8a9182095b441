"""Origin priority, TAI64N decoding and line splitting against plain-Python models."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantdns.functions import decode_tai64n
from tenantdns.operators.origins import ORIGIN_TYPE_PRIORITY, resolve_origin
from tenantdns.sources import parse_text_lines

TYPES = list(ORIGIN_TYPE_PRIORITY) + [0, 99, None]


def resolve_model(candidates):
    """Best candidate by priority then position; any unranked type voids the record."""
    rank = {t: i for i, t in enumerate(ORIGIN_TYPE_PRIORITY)}
    if any(t not in rank for _, _, t in candidates):
        return (None, "unknown_type")
    best = min(candidates, key=lambda c: (rank[c[2]], c[0]))
    return (best[1], None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(TYPES)),
                         min_size=1, max_size=5), min_size=1, max_size=12))
def test_resolve_origin_matches_model(spark, records):
    rows = [(rid, pos, origin, t) for rid, cands in enumerate(records) for pos, (origin, t) in enumerate(cands)]
    df = spark.createDataFrame(rows, "record_id bigint, pos int, origin_id string, type_id int")
    got = {r.record_id: (r.origin_id, r.reason) for r in resolve_origin(df).collect()}
    want = {rid: resolve_model([(pos, o, t) for pos, (o, t) in enumerate(c)]) for rid, c in enumerate(records)}
    assert got == want


def tai64n_model(label):
    if label is None:
        return None
    digits = label[9:17]
    if not digits or any(ch not in "0123456789abcdefABCDEF" for ch in digits):
        return None
    value = int(digits, 16)
    if value >= 2**31:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=value)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("@40789afAFz-")), max_size=26), min_size=1, max_size=30))
def test_decode_tai64n_matches_model(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "t string")
    got = [r[0] for r in df.select(F.date_format(decode_tai64n(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    want = [None if (m := tai64n_model(x)) is None else m.strftime("%Y-%m-%d %H:%M:%S") for x in labels]
    assert got == want


def test_line_splitting_rules(spark):
    # Made-up log lines exercising quoting, short lines and extra fields.
    lines = [
        "t 1 2 3 4 normal 5 - a.example - - - - ff",
        't 1 2 3 4 "blocked x 5 - b.example - - - - ff',
        't 1 2 3 4 normal 5 - "c d.example" - - - - ff',
        "t 1 2 3 4 normal 5 - short.example",
        "t 1 2 3 4 normal 5 - e.example - - - - ff extra more",
        "t  2 3 4 normal 5 - f.example - - - - ff",
    ]
    fields = parse_text_lines(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    picked = [(f._c5, f._c6, f._c8, f._c13) for f in fields]
    assert picked == [
        ("normal", "5", "a.example", "ff"),
        ("blocked x 5 - b.example - - - - ff", None, None, None),
        ("normal", "5", "c d.example", "ff"),
        ("normal", "5", "short.example", None),
        ("normal", "5", "e.example", "ff"),
        ("normal", "5", "f.example", "ff"),
    ]
    assert fields[5]._c1 is None
