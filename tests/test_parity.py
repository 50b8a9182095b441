"""The two log forms agree except where the text decoding loses information."""

import datetime as dt

from pyspark.sql import Row

from tenantdns.operators.parity import as_text_lines, categories_hex, format_parity
from tenantdns.sources import parse_text_lines, text_log_fields

UTC = dt.timezone.utc
LOG_SCHEMA = "timestamp timestamp, handling string, categories array<int>, qname string, origin_id bigint"


def _inputs(spark, rows):
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    ids = spark.createDataFrame([Row(orgId="1", originId="10", label="hq", originTypeId="3")])
    tenants = spark.createDataFrame([Row(orgId="1", originId="x", tenantId="t", deviceId="d", region="r",
                                         s3bucket="b", pos=0)])
    return logs, ids, tenants


def test_categories_render_as_hex(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([([0, 3],), ([1, 151, 1],), ([],), (None,), ([None, 4],)], "c array<int>")
    got = [r[0] for r in df.select(categories_hex(F.col("c"))).collect()]
    assert got == ["9", format((1 << 1) | (1 << 151), "x"), "0", "-", "10"]


def test_masks_longer_than_a_word_keep_their_zeros(spark):
    from pyspark.sql import functions as F

    ids = [[0], [63], [64], [127, 5, 64], [300, 63, 63, None, -1], [None, -1]]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "c array<int>").select(categories_hex(F.col("c"))).collect()]
    assert got == [format(sum(1 << c for c in {c for c in i if c is not None and c >= 0}), "x") for i in ids]


def test_text_rendering_round_trips(spark):
    ts = dt.datetime(2026, 11, 2, 13, 5, 9, 250_000, tzinfo=UTC)
    logs, _, _ = _inputs(spark, [(ts, "normal", [2, 5], "a.example.", 10), (ts, None, None, None, 11)])
    lines, _ = as_text_lines(logs)
    fields = text_log_fields(parse_text_lines(lines)).collect()
    label = f"@40000000{int(ts.timestamp()):08x}00000000"
    assert [tuple(f) for f in fields] == [
        (label, "normal", 10, "a.example.", "24"),
        (label, "-", 11, "-", "-"),
    ]


def test_only_lossy_rows_differ(spark):
    ts = dt.datetime(2026, 11, 2, 13, 5, 9, tzinfo=UTC)
    rows = [
        (ts, "normal", [2, 5], "same.example", 10),            # identical in both forms
        (ts, "url-proxy", [1, 151], "proxy.example", 10),      # top bit 151 lost in text: blocked differs
        (ts, "normal", [1], "has space.example", 10),          # names with a space are not rendered
        (None, "normal", [1], "no-time.example", 10),          # rows without a time are not rendered
    ]
    logs, ids, tenants = _inputs(spark, rows)
    got = sorted(tuple(r) for r in format_parity(logs, ids, tenants).collect())
    assert got == [
        (1, "2026-11-02T01:05:09,3|hq,1,1,1,proxy.example,53,0", 0, 1),
        (1, "2026-11-02T01:05:09,3|hq,1,1,1,proxy.example,53,1", 1, 0),
    ]
