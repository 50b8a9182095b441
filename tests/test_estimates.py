"""Estimating queries stay within their stated error of the exact answers."""

import pytest

from tenantdns.plans import insights
from tenantdns.plans.insights_sql import _GOOD_CHAIN
from tenantdns.plans.core_sql import CLEAN_QNAME, PARQUET_CHAIN, _with
from tests.conftest import dataset, duck_rows

FOLDERS = ["sf0.01", "odd"]


def _exact(folder, sql):
    return {row[0]: row[1:] for row in duck_rows(dataset(folder), sql)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_domains_within_five_percent(spark, folder):
    exact = _exact(folder, _with(*_GOOD_CHAIN) + "SELECT tenant, count(DISTINCT qname) FROM good GROUP BY tenant")
    got = {r.tenant: r.distinct_domains for r in insights.approx_distinct_domains_per_tenant(spark, dataset(folder)).collect()}
    assert set(got) == set(exact)
    for tenant, (n,) in exact.items():
        assert abs(got[tenant] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_origins_within_five_percent(spark, folder):
    sql = _with(*PARQUET_CHAIN) + (f"SELECT {CLEAN_QNAME.format(q='qname')} AS d, count(DISTINCT originId) "
                                   f"FROM attributed WHERE qname IS NOT NULL GROUP BY 1")
    exact = _exact(folder, sql)
    got = {r.domain: r.origins for r in insights.approx_distinct_origins_per_domain(spark, dataset(folder)).collect()}
    assert set(got) == set(exact)
    for domain, (n,) in exact.items():
        assert abs(got[domain] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_domains_listed_by_share(spark, folder):
    sql = _with(*_GOOD_CHAIN) + """SELECT tenant || '/' || qname, e, total FROM (
        SELECT tenant, qname, sum("in") AS e, sum(sum("in")) OVER (PARTITION BY tenant) AS total
        FROM good GROUP BY tenant, qname)"""
    exact = _exact(folder, sql)
    got = {f"{r.tenant}/{r.qname}": r.est_events
           for r in insights.approx_heavy_domains_per_tenant(spark, dataset(folder)).collect()}
    for key, (e, total) in exact.items():
        if e >= 0.01 * total:
            assert key in got
        if e < 0.009 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - e) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_quantiles_within_rank_error(spark, folder):
    sql = _with(*_GOOD_CHAIN) + 'SELECT tenant, list_sort(list("in")) FROM good GROUP BY tenant'
    exact = _exact(folder, sql)
    got = insights.approx_count_quantiles_per_tenant(spark, dataset(folder)).collect()
    assert {r.tenant for r in got} == set(exact)
    for r in got:
        values = exact[r.tenant][0]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_an_empty_name_counts_as_a_domain(spark):
    from tenantdns.operators.insights import approx_distinct_domains_per_tenant

    names = spark.createDataFrame([("t", ""), ("t", "a"), ("t", "b"), ("u", "a")], "tenant string, qname string")
    assert {r[0]: r[1] for r in approx_distinct_domains_per_tenant(names).collect()} == {"t": 3, "u": 1}
