"""Identity, tenant and exclusion directories."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ("orgId", "originId", "label", "originTypeId")
TENANT_COLUMNS = ("orgId", "originId", "tenantId", "deviceId", "region", "s3bucket")

# Low bits of a tenant row position hold the row's index within its file or split.
_POSITION_BITS = 40


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether a folder without a telling suffix holds Parquet part files."""
    try:
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*.parquet")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern)
        return found is not None and len(found) > 0
    except Exception:
        return False


def _is_parquet(path: str, spark: SparkSession | None = None) -> bool:
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet"):
        return True
    if stripped.endswith((".csv", ".txt", ".gz", ".snappy")) or spark is None:
        return False
    return _holds_parquet(spark, stripped)


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A Parquet table, or a CSV file with a header read with every column as text.

    ``fmt`` ("parquet" or "csv") forces the format; otherwise a ``.parquet``
    suffix, or a folder holding ``*.parquet`` files, means Parquet and anything
    else CSV.
    """
    parquet = fmt == "parquet" if fmt else _is_parquet(path, spark)
    if parquet:
        return spark.read.parquet(path)
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def _as_text(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def scan_identities(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The identity directory ``orgId, originId, label, originTypeId``, all text."""
    df = source if isinstance(source, DataFrame) else read_table(spark, source)
    return _as_text(df, IDENTITY_COLUMNS)


def _with_position(df: DataFrame, parquet: bool) -> DataFrame:
    """Add ``pos``, a BIGINT that grows with each row's place in the input.

    Files are taken in path order. Within a Parquet file the row index is exact;
    for text files each split is ranked by (file, start offset) and rows count
    from the split's first id. Only one row per file or split is ranked together,
    so no task sees the whole table.
    """
    if parquet:
        rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_index"))
        files = rows.select("_file").distinct().withColumn(
            "_rank", F.dense_rank().over(Window.orderBy("_file")).cast("bigint"))
        joined = rows.join(files, "_file")
        pos = F.shiftleft(F.col("_rank"), _POSITION_BITS) + F.col("_index")
    else:
        rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_mono"))
        splits = rows.groupBy("_file", "_block").agg(F.min("_mono").alias("_first")).withColumn(
            "_rank", F.dense_rank().over(Window.orderBy("_file", "_block")).cast("bigint"))
        joined = rows.join(splits, ["_file", "_block"])
        pos = F.shiftleft(F.col("_rank"), _POSITION_BITS) + (F.col("_mono") - F.col("_first"))
    return joined.select(*[F.col(c) for c in df.columns], pos.alias("pos"))


def _scan_order(df: DataFrame, parquet: bool):
    """A struct that orders rows as they lie in the input, read straight off the scan."""
    if parquet:
        return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                    F.monotonically_increasing_id())


def scan_tenants(spark: SparkSession, source: str | DataFrame, order_column: str | None = None,
                 exact_positions: bool = True) -> DataFrame:
    """The tenant directory as text, with ``pos``, the row's position in the input.

    Routing takes each org's first listing, so the input order must survive the
    read. For files, ``pos`` comes from the scan itself: a BIGINT with
    ``exact_positions=True``, or, cheaper because no ranking of files is needed,
    an orderable struct of (file, offset) with ``exact_positions=False``. A
    DataFrame input must name an ``order_column`` that already orders its rows.
    """
    if isinstance(source, DataFrame):
        if order_column is None:
            raise ValueError("a tenant DataFrame needs an order_column to define its first rows")
        return source.select(*[F.col(c).cast("string").alias(c) for c in TENANT_COLUMNS],
                             F.col(order_column).cast("bigint").alias("pos"))
    if not exact_positions:
        df = read_table(spark, source)
        return df.select(*[F.col(c).cast("string").alias(c) for c in TENANT_COLUMNS],
                         _scan_order(df, _is_parquet(source, spark)).alias("pos"))
    df = _with_position(read_table(spark, source), _is_parquet(source, spark))
    return df.select(*[F.col(c).cast("string").alias(c) for c in TENANT_COLUMNS], "pos")


def exclusions_beside(identities_path: str, name: str = "excluded.csv") -> str:
    """Path of the optional exclusion list kept next to the identity file."""
    return posixpath.join(posixpath.dirname(identities_path.rstrip("/")), name)


def scan_exclusions(spark: SparkSession, source: str | DataFrame | None) -> DataFrame | None:
    """The exclusion list ``org_id`` as text, or None when it is absent or malformed.

    A path that does not exist, or a table without an ``org_id`` column, means no
    exclusion list; an existing but empty list is present and excludes nothing.
    """
    if source is None:
        return None
    try:
        df = source if isinstance(source, DataFrame) else read_table(spark, source)
    except AnalysisException:
        return None
    if "org_id" not in df.columns:
        return None
    return df.select(F.col("org_id").cast("string").alias("org_id"))
