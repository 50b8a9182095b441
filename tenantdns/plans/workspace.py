"""Where jobs put their output when the caller gives no path.

Output goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, set as
its checkpoint folder; a cluster session without it is an error, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tenantdns-")
        spark.sparkContext.setCheckpointDir(folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in store.listStatus(hpath)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output."""
    return f"{shared_folder(spark)}/tenantdns/{name}-{uuid.uuid4().hex}"
