"""Gzip text files in a folder per partition value, for outputs of very many small files.

On a plain disk, shared or not, Hadoop without its native library starts a process for every new file and
folder to set its permissions, which takes longer than to write a small file. There, Spark's tasks write the
files themselves; on any other file system Spark's own writer does. Layout, names of folders and what a run replaces are alike.

Spark also takes several milliseconds of a core to list and open a small file, many times what it takes to
read one. On a plain disk tasks therefore list and read such files themselves, too.
"""

from __future__ import annotations

import gzip
import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that Spark writes as ``%XX`` in names of partition folders, and the name it gives to null and empty values.
_ESCAPED = {c: f"%{c:02X}" for c in [*range(1, 32), *b"\"#%'*/:=?\\{[]^", 127]}
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def disk_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it; none if it is not on a plain disk."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(hpath).toUri().getPath() if store.getUri().getScheme() == "file" else None


def write_text_files(rows: DataFrame, path: str, partitions: tuple[str, ...], max_lines: int, mode: str = "overwrite") -> None:
    """Write ``value`` as lines of gzip files under ``path``, at most ``max_lines`` each, every task its own files.

    Readers see the files only once all are written. A write that was stopped leaves no file that readers see.
    """
    def write(part: DataFrame, finished: bool) -> None:
        (part.select(*partitions, "value").write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", int(max_lines))
            .option("compression", "gzip")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(finished).lower())
            .partitionBy(*partitions)
            .text(path))

    folder = disk_path(rows.sparkSession, path)
    if folder is None:
        write(rows, finished=True)
        return
    # Spark empties the folder, or refuses it if the mode says so.
    write(rows.limit(0), finished=False)
    # Readers skip names that start with an underscore.
    draft = f"{folder}/_{uuid.uuid4().hex}"
    os.makedirs(draft)
    # Null and empty values share a folder, so they must come together.
    names = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in partitions]
    lines = rows.select(*names, F.coalesce("value", F.lit("")).cast("binary").alias("value")).sortWithinPartitions(*partitions)
    lines.mapInArrow(_file_writer(draft, partitions, int(max_lines)), "done boolean").write.format("noop").mode("overwrite").save()
    for name in os.listdir(draft):
        os.rename(f"{draft}/{name}", f"{folder}/{name}")
    os.rmdir(draft)
    open(f"{folder}/_SUCCESS", "w").close()


def _file_writer(folder: str, partitions: tuple[str, ...], max_lines: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes a task's rows, sorted by the partition columns. Whole in itself, so that executors need not have this library."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[bytes]]]:
        for batch in batches:
            keys = zip(*[batch[c].to_pylist() for c in partitions], strict=True)
            for key, rows in groupby(zip(keys, batch["value"].to_pylist(), strict=True), itemgetter(0)):
                yield key, [value for _, value in rows]

    def write_folder(path: str, several: Iterator[list[bytes]]) -> None:
        os.makedirs(path, exist_ok=True)
        task, number, lines = TaskContext.get(), 0, next(several, None)
        while lines:
            # A task that is run again gives its files the same names, so it replaces them.
            name, room = f"part-{task.partitionId():05d}-{number:03d}.txt.gz", max_lines
            draft = f"{path}/.{task.taskAttemptId()}-{name}"
            with open(draft, "wb") as raw, gzip.GzipFile("", "wb", 6, raw, 0) as file:
                while lines and room:
                    now, lines = lines[:room], lines[room:]
                    file.write(b"\n".join(now) + b"\n")
                    lines, room = lines or next(several, None), room - len(now)
            os.replace(draft, f"{path}/{name}")
            number += 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, several in groupby(parts(batches), itemgetter(0)):
            names = [f"{c}={_NO_VALUE if v is None else v.translate(_ESCAPED)}" for c, v in zip(partitions, key, strict=True)]
            write_folder("/".join([folder, *names]), (lines for _, lines in several))
        yield from ()

    return write


def read_text_files(spark: SparkSession, root: str, folders: list[str], partitions: tuple[str, ...], where: Column, count: bool = False) -> DataFrame:
    """``value`` and the ``partitions`` of every line in the gzip text files of some folders under ``root``.

    Values of partition folders are text; ``where`` chooses among them. With ``count``, one row per file that has lines: the
    partitions and ``lines``, their number.
    """
    folder = disk_path(spark, root)
    if folder is None:
        schema = ", ".join(f"{c} STRING" for c in ("value", *partitions))
        found = spark.read.schema(schema).option("basePath", root).option("pathGlobFilter", "*.txt.gz").text(folders).where(where)
        if not count:
            return found.select("value", *partitions)
        return found.groupBy(*partitions, F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("lines")).drop("path")
    names = ", ".join(f"{c} string" for c in partitions)
    tops = spark.createDataFrame([(disk_path(spark, f),) for f in folders], "path string")
    files = tops.mapInArrow(_file_finder(folder, partitions), f"path string, {names}").where(where)
    # Files are dealt out one by one, as some folders hold far more than others.
    dealt = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    if count:
        return dealt.mapInArrow(_file_reader(partitions, count), f"{names}, lines long")
    return dealt.mapInArrow(_file_reader(partitions, count), f"{names}, value binary").select(F.col("value").cast("string").alias("value"), *partitions)


def _file_finder(root: str, partitions: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the files that readers see in a task's folders, with the values in the names of the folders that hold them."""

    def value(name: str) -> str | None:
        return None if name == _NO_VALUE else re.sub("%([0-9A-Fa-f]{2})", lambda found: chr(int(found[1], 16)), name)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top in (path for batch in batches for path in batch["path"].to_pylist()):
            paths, values = [], []
            for folder, inner, files in os.walk(top):
                inner[:] = [n for n in inner if n[0] not in "_."]
                files = [f"{folder}/{n}" for n in files if n[0] not in "_." and n.endswith(".txt.gz")]
                held = dict(n.split("=", 1) for n in os.path.relpath(folder, root).split("/") if "=" in n)
                paths += files
                values += [[value(held[c]) if c in held else None for c in partitions]] * len(files)
            columns = zip(*values, strict=True) if values else [()] * len(partitions)
            yield pa.record_batch([pa.array(c, pa.string()) for c in (paths, *columns)], ["path", *partitions])

    return find


def _file_reader(partitions: tuple[str, ...], count: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the files that a task is given, some megabytes at a time; lines end as they do for Spark."""
    size = 1 << 22

    def parts(path: str) -> Iterator[list[bytes]]:
        with gzip.open(path) as file:
            while data := file.read(size):
                yield (data + file.readline()).splitlines()

    def counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = np.array([sum(map(len, parts(path))) for path in batch["path"].to_pylist()], np.int64)
        filled = np.flatnonzero(lines)
        return pa.record_batch([*[batch[c].take(pa.array(filled)) for c in partitions], pa.array(lines[filled])], [*partitions, "lines"])

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines, files, held = [], [], 0

        def gathered() -> pa.RecordBatch:
            of_file = pa.array(np.repeat([n for n, _ in files], [k for _, k in files]).astype(np.int64))
            return pa.record_batch([*[batch[c].take(of_file) for c in partitions], pa.array(lines, pa.binary())], [*partitions, "value"])

        for number, path in enumerate(batch["path"].to_pylist()):
            for some in parts(path):
                lines += some
                files.append((number, len(some)))
                held += sum(map(len, some))
                if held >= size:
                    yield gathered()
                    lines, files, held = [], [], 0
        yield gathered()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if count:
                yield counts(batch)
            else:
                yield from rows(batch)

    return read
