"""Column functions: golden cases, edge cases, and plain-Python models with hypothesis."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tenantdns.functions import (
    blocked_flag,
    clean_domain,
    decode_mask,
    decode_mask_full,
    decode_tai64n,
    event_time_text,
    identity_label,
    org_key,
    parse_int64,
)
from tenantdns.operators.normalize import normalize_events

UTC = dt.timezone.utc


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


# --- normalized rows: verdict rule, label mode and cleaned name together -----------------

GOLDEN = [
    ("phish", [], "Shop.Example.", "type_label", "b|a", "Shop.Example", 1),
    ("allowed", [151], "x.example", "origin_id", "1", "x.example", 0),
    ("url-proxy", [7], "cdn.example..", "origin_id", "1", "cdn.example.", 0),
    ("url-proxy", [7, 151], "search.local,cdn.example", "type_label", "b|a", "cdn.example", 1),
]


@pytest.mark.parametrize("handling,cats,qname,mode,label,clean,blocked", GOLDEN)
def test_golden_normalization(spark, handling, cats, qname, mode, label, clean, blocked):
    ts = dt.datetime(2026, 11, 3, 18, 5, 9, tzinfo=UTC)
    row = Row(timestamp=ts, handling=handling, categories=cats, qname=qname, orgId="7", originTypeId="b",
              originId="1", label="a", qname_count=4)
    schema = ("timestamp timestamp, handling string, categories array<int>, qname string, orgId string, "
              "originTypeId string, originId string, label string, qname_count bigint")
    out = normalize_events(spark.createDataFrame([row], schema), label_mode=mode).collect()
    assert [tuple(r) for r in out] == [(7, "2026-11-03T06:05:09", label, 4, 4, 4, clean, 53, blocked)]


# --- edge cases ------------------------------------------------------------------------

@pytest.mark.parametrize("raw,clean", [
    ("a.com..", "a.com."), ("a.com. ", "a.com."), (" a.com .", "a.com"), ("a,b,", "b"), (",,,", ""),
    ("a, b", " b"), ("A.Com.", "A.Com"), ("\ta.com\t", "a.com"), ("db._udp.loc,x.example.", "x.example"),
    ("a.com\n", "a.com"), (None, None),
])
def test_clean_domain(spark, raw, clean):
    assert _one(spark, clean_domain(F.col("q")), raw, "q string") == clean


@pytest.mark.parametrize("mask,dropped,full", [
    ("0", [], []), ("1", [], [0]), ("3", [], [0, 1]), ("5", [0], [0, 2]), ("e", [1], [1, 2, 3]),
    ("ff", [0, 1, 2, 3, 4, 5], list(range(8))), ("00FF", [0, 1, 2, 3, 4, 5], list(range(8))),
    ("zz", None, None), ("0x1f", None, None), ("", None, None), ("-", None, None), (None, None, None),
    ("-1f", None, None), (" 1f", None, None),
])
def test_decode_mask(spark, mask, dropped, full):
    assert _one(spark, decode_mask(F.col("m")), mask, "m string") == dropped
    assert _one(spark, decode_mask_full(F.col("m")), mask, "m string") == full


def _hex(bits):
    return format(sum(1 << b for b in bits), "x")


@pytest.mark.parametrize("bits,expected", [
    ({1, 3, 151}, [1, 3]), ({151, 152}, []), ({151, 153}, [151]), ({3, 151, 155}, [3, 151]),
])
def test_decode_wide_mask(spark, bits, expected):
    assert _one(spark, decode_mask(F.col("m")), _hex(bits), "m string") == expected
    assert _one(spark, decode_mask_full(F.col("m")), _hex(bits), "m string") == sorted(bits)


@pytest.mark.parametrize("label,expected", [
    ("@400000005a4a35f400000000", dt.datetime(2018, 1, 1, 13, 21, 56)),
    ("@400000007fffffff00000000", dt.datetime(2038, 1, 19, 3, 14, 7)),
    ("@40000000ff", dt.datetime(1970, 1, 1, 0, 4, 15)),
    ("@400000008000000000000000", None), ("@4000", None), ("@40000000zzzzzzzz00000000", None), (None, None),
])
def test_decode_tai64n(spark, label, expected):
    got = _one(spark, F.date_format(decode_tai64n(F.col("t")), "yyyy-MM-dd HH:mm:ss"), label, "t string")
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


@pytest.mark.parametrize("handling,cats,expected", [
    (None, [1], 0), ("BLOCKED", [1], 0), ("botnet", None, 1), ("url-proxy", [1, None], 0),
    ("url-proxy", [151], 1), ("url-proxy-https", [3, 151], 1), ("normal", [151], 0), ("allowed", [151], 0),
])
def test_blocked_flag(spark, handling, cats, expected):
    df = spark.createDataFrame([(handling, cats)], "h string, c array<int>")
    assert df.select(blocked_flag(F.col("h"), F.col("c"))).first()[0] == expected


def test_labels_write_null_parts(spark):
    df = spark.createDataFrame([("9", None, "5"), (None, "x", None)], "t string, l string, o string")
    typed = [r[0] for r in df.select(identity_label(F.col("t"), F.col("l"), F.col("o"))).collect()]
    by_origin = [r[0] for r in df.select(identity_label(F.col("t"), F.col("l"), F.col("o"), "origin_id")).collect()]
    assert typed == ["9|null", "null|x"] and by_origin == ["5", "null"]


@pytest.mark.parametrize("text,key,parsed", [
    ("12", 12, 12), (" 12 ", 0, 12), ("n/a", 0, None), ("+7", 7, 7), ("99999999999", 0, 99999999999),
    (None, 0, None), ("1.5", 0, None),
])
def test_integer_keys(spark, text, key, parsed):
    assert _one(spark, org_key(F.col("s")), text, "s string") == key
    assert _one(spark, parse_int64(F.col("s")), text, "s string") == parsed


# --- plain-Python models ---------------------------------------------------------------

def clean_model(q):
    if q is None:
        return None
    if q.endswith("."):
        q = q[:-1]
    q = q.lstrip("".join(chr(c) for c in range(0x21))).rstrip("".join(chr(c) for c in range(0x21)))
    if "," in q:
        pieces = q.split(",")
        while pieces and pieces[-1] == "":
            pieces.pop()
        return pieces[-1] if pieces else ""
    return q


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.,-_ \tZé中")), max_size=12), min_size=1, max_size=25))
def test_clean_domain_matches_model(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "q string")
    got = [r[0] for r in df.select(clean_domain(F.col("q"))).collect()]
    assert got == [clean_model(n) for n in names]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sets(st.integers(min_value=0, max_value=200), max_size=8), min_size=1, max_size=20),
       st.booleans())
def test_decode_mask_matches_model(spark, masks, upper):
    texts = [_hex(b).upper() if upper else _hex(b) for b in masks]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = df.select(decode_mask_full(F.col("m")), decode_mask(F.col("m"))).collect()
    for bits, row in zip(masks, got):
        full = sorted(bits)
        top = full[-1] if full else None
        assert row[0] == full
        assert row[1] == [b for b in full if top is not None and b < top - 1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**31 - 1), min_size=1, max_size=20))
def test_event_time_text_matches_model(spark, seconds):
    df = spark.createDataFrame([(dt.datetime.fromtimestamp(s, UTC) + dt.timedelta(microseconds=999),) for s in seconds],
                               "ts timestamp")
    got = [r[0] for r in df.select(event_time_text(F.col("ts"), df.schema["ts"].dataType)).collect()]
    for s, text in zip(seconds, got):
        d = dt.datetime.fromtimestamp(s, UTC)
        assert text == f"{d.year}-{d:%m-%d}T{d:%I:%M:%S}"


def test_event_time_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 2, 13, 5, 9, 500, tzinfo=UTC),),
                                (dt.datetime(2018, 1, 1, 0, 21, 56, tzinfo=UTC),)], "ts timestamp")
    expr = [event_time_text(F.col("ts"), df.schema["ts"].dataType, c) for c in ("12h", "24h")]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(*expr).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert all(r == results[0] for r in results)
    assert results[0] == [("2026-11-02T01:05:09", "2026-11-02T13:05:09"), ("2018-01-01T12:21:56", "2018-01-01T00:21:56")]


def test_blocked_rule_is_configurable(spark):
    ts = dt.datetime(2026, 11, 2, tzinfo=UTC)
    rows = [Row(timestamp=ts, handling=h, categories=[7], qname="a.example", orgId="1", originTypeId="3",
                originId="5", label="x", qname_count=1) for h in ("BLOCKED", "url-proxy", "blocked")]
    df = spark.createDataFrame(rows, "timestamp timestamp, handling string, categories array<int>, qname string, "
                                     "orgId string, originTypeId string, originId string, label string, "
                                     "qname_count bigint")
    default = sorted(r.blocked for r in normalize_events(df).collect())
    custom = sorted(r.blocked for r in normalize_events(df, blocking=("BLOCKED",), proxy_category=7).collect())
    assert default == [0, 0, 1]
    assert custom == [0, 1, 1]


def test_timestamp_without_zone_is_read_as_utc(spark):
    from tenantdns.functions import hour_start

    values = [dt.datetime(2026, 11, 2, 13, 5, 9, 999_999), dt.datetime(1969, 12, 31, 23, 59, 59, 500_000),
              dt.datetime(2018, 1, 1, 0, 21, 56, 648_000)]
    ntz = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    tz = spark.createDataFrame([(v.replace(tzinfo=UTC),) for v in values], "ts timestamp")

    def render(df):
        dtype = df.schema["ts"].dataType
        return [tuple(r) for r in df.select(event_time_text(F.col("ts"), dtype),
                                            event_time_text(F.col("ts"), dtype, "24h"),
                                            F.unix_micros(hour_start(F.col("ts"), dtype))).collect()]

    assert render(ntz) == render(tz)
    assert render(tz)[1][:2] == ("1969-12-31T11:59:59", "1969-12-31T23:59:59")


def test_utf16_units(spark):
    from tenantdns.operators.metrics import utf16_units

    texts = ["abc", "é", "a\U0001F600é", "", None, "中文\U00010348"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(utf16_units(F.col("s"))).collect()]
    assert got == [len(t.encode("utf-16-be")) // 2 if t is not None else None for t in texts]
