"""Queries over a dataset folder about how origins behave: visits, follow-ups, exposure, likeness and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantdns.operators import behaviour
from tenantdns.plans.pipeline import Inputs, stages
from tenantdns.plans.workspace import shared_folder


def blocked_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Domains that origins turn to within a minute after a blocked one."""
    return behaviour.blocked_followups(Inputs.from_folder(spark, folder).logs)


def query_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each origin's visits, separated by 30 idle minutes or more."""
    return behaviour.query_sessions(Inputs.from_folder(spark, folder).logs)


def tenant_volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Queries, blocked queries and origins by tenant, verdict and hour, with every subtotal."""
    inputs = Inputs.from_folder(spark, folder)
    found = stages(inputs)
    return behaviour.tenant_volume_cube(inputs.logs, found.enrolled, found.directory)


def exposure_before_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled origins that reached a malicious domain before its first detection."""
    inputs = Inputs.from_folder(spark, folder)
    return behaviour.exposure_before_detection(inputs.logs, stages(inputs).enrolled)


def domain_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Every domain's risk, spread from malicious domains over the origins that ask for both."""
    shared_folder(spark)
    return behaviour.domain_risk_spread(Inputs.from_folder(spark, folder).logs)
