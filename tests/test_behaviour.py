"""Reports on the behaviour of origins against reference SQL, and against plain versions over rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tenantdns.operators.collapse import collapse_events
from tenantdns.operators.collapsed_store import CollapsedStore
from tenantdns.plans import behaviour, behaviour_sql as sql
from tenantdns.plans.workspace import run_folder
from tenantdns.streaming.beacons import earliest_timer
from tests.conftest import assert_same_rows, dataset, duck_rows, spark_rows

LOG = "timestamp timestamp, handling string, categories array<int>, qname string, origin_id bigint"
START = dt.datetime(2026, 11, 2, 23, 50, tzinfo=dt.timezone.utc)
PAIRS = {
    "blocked_followups": (behaviour.blocked_followups, sql.BLOCKED_FOLLOWUPS_SQL),
    "query_sessions": (behaviour.query_sessions, sql.QUERY_SESSIONS_SQL),
    "tenant_volume_cube": (behaviour.tenant_volume_cube, sql.TENANT_VOLUME_CUBE_SQL),
    "exposure_before_detection": (behaviour.exposure_before_detection, sql.EXPOSURE_BEFORE_DETECTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, folder):
    query, statement = PAIRS[name]
    path = dataset(folder)
    assert_same_rows(spark_rows(query(spark, path)), duck_rows(path, statement))


def log(spark, rows):
    """Rows of (seconds, verdict, name, origin)."""
    return spark.createDataFrame([(START + dt.timedelta(seconds=s), v, None, q, o) for s, v, q, o in rows], LOG)


def test_cube_counts_origins_without_sets_of_them(spark):
    path = dataset("sf0.001")
    plan = behaviour.tenant_volume_cube(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert "cube" not in plan and "distinct" not in plan.lower()


def test_stored_collapse_takes_days_in_any_order_and_again(spark):
    rows = [(s, v, q, o) for s in (0, 5, 90_000, 90_001, 180_000) for v, q, o in [("normal", "a", 1), ("malware", None, None)]]
    whole = log(spark, rows).unionByName(spark.createDataFrame([(None, "normal", [1, None], "a", 1)] * 2, LOG))
    day = F.to_date("timestamp")
    store = CollapsedStore(spark, run_folder(spark, "collapsed"))
    with pytest.raises(FileNotFoundError):
        store.collapsed()
    store.deliver(whole.where("timestamp IS NULL"))
    for d in [r[0] for r in whole.select(day).distinct().collect() if r[0]][::-1]:
        store.deliver(whole.where(day == F.lit(d)).withColumn("qname", F.lit("wrong")))
        store.deliver(whole.where(day == F.lit(d)))
        store.deliver(whole.where(day == F.lit(d)))
    assert_same_rows(spark_rows(store.collapsed()), spark_rows(collapse_events(whole).select(*store.collapsed().columns)))


def test_earliest_timer_needs_five_even_gaps():
    def timer(*seconds):
        return earliest_timer(np.array(seconds, np.int64) * 1_000_000)

    assert timer(0, 100, 200, 300, 400) is None
    assert timer(0, 100, 200, 300, 400, 510) == (510_000_000, 102.0)
    assert timer(0, 100, 200, 300, 400, 511) is None
    assert timer(0, 9, 18, 27, 36, 45) is None
    assert timer(-7, 0, 100, 200, 250, 300, 400, 500, 600, 700, 800, 900) == (800_000_000, 100.0)
