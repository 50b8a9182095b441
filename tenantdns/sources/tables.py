"""Resolve named tables inside one dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_SUFFIXES = (".parquet", ".csv", ".txt", "")


class TableSet:
    """Tables stored side by side as ``<folder>/<name>.parquet`` (or ``.csv``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        for suffix in _SUFFIXES:
            candidate = f"{self.folder}/{name}{suffix}"
            if "://" in candidate or os.path.exists(candidate):
                return candidate
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        from tenantdns.sources.directories import read_table

        return read_table(self.spark, self.path(name))
