"""Deliver the past traffic of orgs and origins that enrolled after a run.

A published run drops the queries of origins that no enrolled identity names. Each one
therefore records the org and identity ids it knew, and its commit names that record. Once the
directories have grown, ``publish_late_enrollments`` normalizes the same log again for the newly
enrolled alone, so that no line is delivered twice. Ids are compared as exact strings.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantdns.operators.attribution import identity_keys
from tenantdns.plans.jobs import known_ids_kind, publish_run
from tenantdns.plans.pipeline import Inputs
from tenantdns.sinks import Deliveries, run_id

IDS = ["orgId", "originId"]


def delivered_identities(deliveries: Deliveries, run_time: dt.datetime) -> DataFrame:
    """``orgId, originId`` of the identities whose traffic a run, or a later one that completed it, has delivered.

    An org that was known but had no traffic counts as delivered. A run without a record raises ``ValueError``.
    """
    kind = known_ids_kind(run_id(run_time))
    records = [e.folder for e in deliveries.entries() if e.kind == kind]
    if not records:
        raise ValueError(f"run {run_id(run_time)} of {deliveries.root} has no record of the ids it knew")
    read = deliveries.spark.read.schema("orgId STRING, originId STRING").parquet
    # A run delivers an identity only if it knew its org too.
    known = [read(f"{r}/identities").join(read(f"{r}/orgs").select("orgId"), "orgId", "left_semi") for r in records]
    return reduce(DataFrame.unionByName, known).distinct()


def newly_enrolled(inputs: Inputs, delivered: DataFrame) -> DataFrame:
    """The identity rows, copies included, that are enrolled now and not among ``delivered``."""
    return inputs.identities.join(inputs.tenants.select("orgId"), "orgId", "left_semi").join(delivered, IDS, "left_anti")


def of_origins(logs: DataFrame, identities: DataFrame) -> DataFrame:
    """The log rows of some identities' origins.

    They are chosen before the log is collapsed, so its shuffle carries the newly enrolled traffic only.
    """
    integral = isinstance(logs.schema["origin_id"].dataType, T.IntegralType)
    origins = identity_keys(identities, integral).select(F.col("_origin_key").alias("origin_id"))
    return logs.join(origins, "origin_id", "left_semi").select(*logs.columns)


def publish_late_enrollments(deliveries: Deliveries, inputs: Inputs, first_run: dt.datetime, run_time: dt.datetime, **kwargs) -> bool:
    """Publish, as the run ``run_time``, what ``first_run`` dropped of the same log for want of an org or identity.

    ``inputs`` holds that log and the grown directories. Lines, rejects and metric points cover
    the newly enrolled alone; files published before stay as they are. Returns False, and publishes nothing, if
    nobody has enrolled since or the run is published already. One stopped before its commit can be called again.
    """
    late = newly_enrolled(inputs, delivered_identities(deliveries, first_run))
    path = deliveries.new_record_folder()
    late.write.parquet(path)
    # Read for each use by itself, as the chosen log rows are joined with the identities again.
    origins, identities = (deliveries.spark.read.schema(late.schema).parquet(path) for _ in range(2))
    if identities.isEmpty():
        return False
    chosen = dataclasses.replace(inputs, logs=of_origins(inputs.logs, origins), identities=identities)
    return publish_run(deliveries, chosen, run_time, knew=inputs, completes=first_run, **kwargs)
