"""Readers and directory operators: file formats, positions, exclusions, routing and origin priority."""

import os
import tempfile

import pytest
from pyspark.sql import Row

from tenantdns.operators.identities import enrolled_identities, exclude_orgs, tenant_directory
from tenantdns.operators.origins import resolve_origin
from tenantdns.operators.routing import route
from tenantdns.sources import (
    parse_text_lines,
    read_parquet_logs,
    read_text_logs,
    scan_exclusions,
    scan_identities,
    scan_tenants,
)
from tests.conftest import dataset, spark_rows


def _scratch():
    return tempfile.mkdtemp(prefix="tenantdns-src-")


def test_text_files_plain_and_snappy_read_like_the_line_table(spark):
    lines = spark.read.parquet(os.path.join(dataset("odd"), "dns_log_lines.parquet"))
    expected = spark_rows(parse_text_lines(lines))
    for codec in ("none", "snappy"):
        folder = os.path.join(_scratch(), codec)
        lines.coalesce(2).write.option("compression", codec).text(folder)
        assert spark_rows(read_text_logs(spark, folder)) == expected


def test_csv_directories_read_as_text(spark):
    folder = _scratch()
    src = dataset("odd")
    for name in ("origin_identities", "tenant_routes"):
        (spark.read.parquet(os.path.join(src, f"{name}.parquet")).coalesce(1).write
            .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(folder, f"{name}.csv")))
    ids_csv = scan_identities(spark, os.path.join(folder, "origin_identities.csv"))
    ids_pq = scan_identities(spark, os.path.join(src, "origin_identities.parquet"))
    assert spark_rows(ids_csv) == spark_rows(ids_pq)
    ten_csv = scan_tenants(spark, os.path.join(folder, "tenant_routes.csv"))
    ten_pq = scan_tenants(spark, os.path.join(src, "tenant_routes.parquet"))
    assert ten_csv.select("pos").distinct().count() == ten_csv.count()
    def in_order(df):
        return [tuple(r)[:6] for r in df.orderBy("pos").collect()]

    assert in_order(ten_csv) == in_order(ten_pq)
    assert spark_rows(tenant_directory(ten_csv)) == spark_rows(tenant_directory(ten_pq))
    assert {r.deviceId for r in ten_csv.collect()} == {r.deviceId for r in ten_pq.collect()}


def test_positions_follow_file_order(spark):
    ten = scan_tenants(spark, os.path.join(dataset("odd"), "tenant_routes.parquet"))
    raw = spark.read.parquet(os.path.join(dataset("odd"), "tenant_routes.parquet")).collect()
    assert [tuple(r)[:6] for r in ten.orderBy("pos").collect()] == [tuple(r) for r in raw]


def test_missing_log_column_is_named(spark):
    df = spark.createDataFrame([Row(timestamp=None, handling="x", qname="a", origin_id=1)],
                               "timestamp timestamp, handling string, qname string, origin_id bigint")
    with pytest.raises(ValueError, match="categories"):
        read_parquet_logs(spark, df)


def test_exclusion_list_absent_or_malformed(spark):
    folder = _scratch()
    assert scan_exclusions(spark, os.path.join(folder, "missing.csv")) is None
    spark.createDataFrame([Row(other="1")]).write.option("header", "true").csv(os.path.join(folder, "bad.csv"))
    assert scan_exclusions(spark, os.path.join(folder, "bad.csv")) is None
    empty = spark.createDataFrame([], "org_id string")
    ids = spark.createDataFrame([Row(orgId="1", originId="9", label="a", originTypeId="3")] * 2)
    assert exclude_orgs(ids, None).count() == 2
    assert exclude_orgs(ids, scan_exclusions(spark, empty)).count() == 1


def test_exclusions_use_exact_strings(spark):
    ids = spark.createDataFrame([Row(orgId=o, originId="9", label="a", originTypeId="3") for o in ("1", "2", None)])
    excl = spark.createDataFrame([(" 1 ",), ("2",), (None,)], "org_id string")
    assert sorted((r.orgId or "") for r in exclude_orgs(ids, excl).collect()) == ["", "1"]


def test_repeated_listing_multiplies_identities_and_routes_to_first(spark):
    ids = spark.createDataFrame([Row(orgId="5", originId="50", label="a", originTypeId="3")])
    tenants = spark.createDataFrame([
        Row(orgId="5", originId="x", tenantId="first", deviceId="001", region="r", s3bucket="b", pos=1),
        Row(orgId="5", originId="x", tenantId="second", deviceId="002", region="r", s3bucket="b", pos=2),
    ])
    assert enrolled_identities(ids, tenants).count() == 2
    assert enrolled_identities(ids, tenants, dedupe_tenants=True).count() == 1
    assert [tuple(r) for r in tenant_directory(tenants).collect()] == [(5, "first", "001")]


def test_unknown_org_routes_to_unknown(spark):
    directory = spark.createDataFrame([(1, "t", "d")], "org_key int, tenant string, device string")
    rows = spark.createDataFrame([(42, "x"), (1, "y")], "org_key int, v string")
    got = sorted(tuple(r) for r in route(rows, directory).collect())
    assert got == [(1, "t", "d", "y"), (42, "unknown", "42", "x")]


def test_non_integer_org_fails_the_directory(spark):
    tenants = spark.createDataFrame([Row(orgId="x1", tenantId="t", deviceId="d", pos=0)])
    with pytest.raises(Exception, match="not an integer"):
        tenant_directory(tenants).collect()


def test_origin_priority(spark):
    rows = [(1, 0, "a", 1), (1, 1, "b", 36), (2, 0, "a", 9), (2, 1, "b", 9), (3, 0, "a", 36), (3, 1, "b", 99),
            (4, 0, "a", 36), (4, 1, "b", None), (5, 0, None, 36), (5, 1, "b", 34)]
    df = spark.createDataFrame(rows, "record_id bigint, pos int, origin_id string, type_id int")
    got = {r.record_id: (r.origin_id, r.reason) for r in resolve_origin(df).collect()}
    assert got == {1: ("b", None), 2: ("a", None), 3: (None, "unknown_type"), 4: (None, "unknown_type"),
                   5: (None, None)}


def test_inactive_orgs_have_no_logged_origin(spark):
    """Made-up directory rows: org 1 is active, org 2 has an identity but no traffic, org 3 has none."""
    from tenantdns.operators.insights import inactive_tenant_orgs

    directory = spark.createDataFrame([(1, "t", "a"), (2, "t", "b"), (3, "u", "c")],
                                      "org_key int, tenant string, device string")
    enrolled = spark.createDataFrame([("1", "3", "10", "x"), ("2", "3", " 20", "y"), ("2", "3", "n/a", "z")],
                                     "orgId string, originTypeId string, originId string, label string")
    logs = spark.createDataFrame([(10,), (10,), (None,), (30,)], "origin_id bigint")
    got = sorted(tuple(r) for r in inactive_tenant_orgs(directory, logs, enrolled).collect())
    assert got == [(2, "t", "b", 2), (3, "u", "c", 0)]


def test_parquet_folder_without_suffix_is_read_as_parquet(spark):
    from tenantdns.sources import read_table

    folder = os.path.join(_scratch(), "identities")
    spark.read.parquet(os.path.join(dataset("odd"), "origin_identities.parquet")).write.parquet(folder)
    assert read_table(spark, folder).columns == ["orgId", "originId", "label", "originTypeId"]


def test_exclusions_beside_the_identity_file(spark):
    from tenantdns.sources import exclusions_beside

    assert exclusions_beside("/data/dirs/identities.csv") == "/data/dirs/excluded.csv"
    assert exclusions_beside("s3://b/dirs/identities.csv/") == "s3://b/dirs/excluded.csv"


def test_bad_lines_go_to_quarantine_unchanged(spark):
    from collections import Counter

    from tenantdns.operators.audit import audit_with_quarantine

    lines = spark.read.parquet(os.path.join(dataset("odd"), "dns_log_lines.parquet"))
    path = os.path.join(_scratch(), "quarantine")
    audited = audit_with_quarantine(lines, path)
    bad = Counter(r.value for r in audited.where("NOT ok").collect())
    assert bad and Counter(r.value for r in spark.read.parquet(path).collect()) == bad


def test_text_origin_ids_keep_their_type_and_match_exactly(spark):
    import datetime as dt

    from tenantdns.operators.attribution import attribute_events
    from tenantdns.operators.collapse import collapse_events

    ts = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    logs = read_parquet_logs(spark, spark.createDataFrame(
        [(ts, "normal", [1], "a.example", "10"), (ts, "normal", [1], "a.example", "010"),
         (ts, "normal", [1], "a.example", None)],
        "timestamp timestamp, handling string, categories array<int>, qname string, origin_id string"))
    assert dict(logs.dtypes)["origin_id"] == "string"
    ids = spark.createDataFrame([Row(orgId="1", originTypeId="3", originId="10", label="x")])
    got = attribute_events(collapse_events(logs), ids).collect()
    assert [(r.originId, r.qname_count) for r in got] == [("10", 1)]


def test_blank_lines_of_text_logs_are_rows(spark, tmp_path):
    (tmp_path / "part.txt").write_text("@4000 1.1.1.1\n\n@4001 2.2.2.2\n")
    from tenantdns.sources.logs import read_text_logs

    assert read_text_logs(spark, str(tmp_path)).count() == 3
