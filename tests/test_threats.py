"""Lookalike names and beaconing against brute force over rows made up for the test."""

import datetime as dt
import statistics
from collections import Counter
from itertools import permutations

import pytest

from tenantdns.operators.threats import beaconing_origins, lookalike_domains

LOG = "timestamp timestamp, origin_id bigint, qname string"


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_lookalikes_match_brute_force(spark):
    counts = Counter({"vencor.test": 1, "pencor.test": 4, "login.test": 2, "logins.test": 3, "llogin.test": 1, "lgoin.test": 1,
                      "aab": 1, "ab": 5, "b": 2, "büro.test": 1, "buro.test": 2, "x" * 400: 1, "x" * 399: 2, "x" * 398 + "y": 1})
    rows = [(None, 1, name) for name, n in counts.items() for _ in range(n)]
    rows += [(None, 1, " PENCOR.test. "), (None, 1, None), (None, 1, ""), (None, 1, ".")]
    counts["pencor.test"] += 1
    expected = {(a, b, counts[a], counts[b]) for a, b in permutations(counts, 2) if counts[a] < counts[b] and one_change(a, b)}
    found = [tuple(r) for r in lookalike_domains(spark.createDataFrame(rows, LOG)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_beaconing_measures_gaps_between_distinct_times(spark):
    start = dt.datetime(2026, 11, 2, 22, tzinfo=dt.timezone.utc)
    steady = [start + dt.timedelta(minutes=30 * i) for i in range(12)]
    uneven = [start + dt.timedelta(seconds=i**3 + 0.25 * i) for i in range(60)]
    rows = [(t, 1, "a.test.") for t in steady + steady[:3]] + [(t, 1, "b.test") for t in reversed(uneven)]
    rows += [(t, 2, "a.test") for t in steady[:9]] + [(None, 1, "a.test"), (start, None, "a.test"), (start, 1, None)]
    found = {(r.origin_id, r.domain): r for r in beaconing_origins(spark.createDataFrame(rows, LOG)).collect()}
    assert set(found) == {(1, "a.test"), (1, "b.test")}
    assert (found[1, "a.test"].times, found[1, "a.test"].mean_gap, found[1, "a.test"].gap_variation) == (12, 1800.0, 0.0)
    gaps = [(b - a).total_seconds() for a, b in zip(uneven, uneven[1:])]
    assert found[1, "b.test"].mean_gap == pytest.approx(statistics.mean(gaps))
    assert found[1, "b.test"].gap_variation == pytest.approx(statistics.pstdev(gaps) / statistics.mean(gaps))


def test_origin_lists(spark):
    from tenantdns.operators.origins import resolve_origin_lists

    rows = [(1, [("a", 1), ("b", 36)]), (2, [("a", 9), ("b", 9)]), (3, [("a", 36), ("b", 99)]), (4, []), (5, None), (6, [("a", None)])]
    records = spark.createDataFrame(rows, "record_id bigint, candidates array<struct<origin_id:string,type_id:int>>")
    assert {tuple(r) for r in resolve_origin_lists(records).collect()} == {
        (1, "b", None), (2, "a", None), (3, None, "unknown_type"), (4, None, "no_candidates"), (5, None, "no_candidates"),
        (6, None, "unknown_type")}
