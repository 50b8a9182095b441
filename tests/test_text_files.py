"""Gzip text files written by tasks, in the layout of Spark's own writer."""

import gzip

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tenantdns.sinks.text_files import read_text_files, write_text_files

# Made up for the test: names with characters that folders can't have, and none at all.
TENANTS = ["plain", "a/b=c", "50% #1?", "[x]{y}^", "it's \"q\"\\", "", None, "J\u00f6rg"]


def _rows(spark, tenants=TENANTS, lines=5):
    return spark.createDataFrame([(t, f"{t} line {i}" if i else None) for t in tenants for i in range(lines)], "tenant string, value string").repartition(3)


def _files(folder):
    return {str(p.relative_to(folder)) for p in folder.rglob("*") if p.is_file() and p.name != "_SUCCESS"}


def test_folders_and_rows_are_those_of_sparks_writer(spark, tmp_path):
    rows = _rows(spark)
    write_text_files(rows, str(tmp_path / "ours"), ("tenant",), 1000)
    rows.write.partitionBy("tenant").option("compression", "gzip").text(str(tmp_path / "sparks"))
    assert {p.name for p in (tmp_path / "ours").iterdir()} == {p.name for p in (tmp_path / "sparks").iterdir() if p.suffix != ".crc"}
    schema = "value string, tenant string"
    ours, sparks = (sorted(map(str, spark.read.schema(schema).text(str(tmp_path / n)).collect())) for n in ("ours", "sparks"))
    assert ours == sparks and len(ours) == rows.count()


def test_a_folder_holds_full_files_and_nothing_else(spark, tmp_path):
    write_text_files(_rows(spark, ["t"], 25).coalesce(1), str(tmp_path), ("tenant",), 10)
    files = sorted(_files(tmp_path))
    assert [len(gzip.open(tmp_path / f).read().splitlines()) for f in files] == [10, 10, 5]


def test_a_new_write_replaces_all_and_one_that_fails_shows_nothing(spark, tmp_path):
    write_text_files(_rows(spark, ["old"]), str(tmp_path), ("tenant",), 10)
    write_text_files(_rows(spark, ["new"]), str(tmp_path), ("tenant",), 10)
    assert {f.split("/")[0] for f in _files(tmp_path)} == {"tenant=new"}

    def fail(batches):
        yield next(batches)
        raise ValueError("stopped")

    broken = _rows(spark, ["broken"]).coalesce(1).mapInArrow(fail, "tenant string, value string")
    with pytest.raises(PythonException, match="stopped"):
        write_text_files(broken, str(tmp_path), ("tenant",), 10)
    assert spark.read.schema("value string, tenant string").text(str(tmp_path)).count() == 0
    assert not (tmp_path / "_SUCCESS").exists()


def test_tasks_read_the_rows_that_sparks_reader_reads(spark, tmp_path):
    # Made up for the test: line ends of all kinds, a null and an empty line, and letters beyond ASCII.
    values = ["one", "two\r\nlines", "also\rtwo", "", None, "ä€"]
    rows = spark.createDataFrame([(t, v) for t in TENANTS for v in values], "tenant string, value string")
    write_text_files(rows.repartition(3), str(tmp_path / "n=1"), ("tenant",), 2)
    (tmp_path / "n=1" / "_left").mkdir()
    (tmp_path / "n=1" / "_left" / "part.txt.gz").write_bytes(gzip.compress(b"of a write that was stopped\n"))
    schema = "value string, n string, tenant string"
    expected = spark.read.schema(schema).text(str(tmp_path)).where("tenant IS NULL OR tenant != 'plain'")
    chosen = F.col("tenant").isNull() | (F.col("tenant") != "plain")
    found = read_text_files(spark, str(tmp_path), [f"{tmp_path}/n=1"], ("n", "tenant"), chosen)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    files = expected.groupBy("n", "tenant", F.col("_metadata.file_path")).agg(F.count(F.lit(1)).alias("lines")).drop("file_path")
    counted = read_text_files(spark, str(tmp_path), [f"{tmp_path}/n=1"], ("n", "tenant"), chosen, count=True)
    assert sorted(map(str, counted.collect())) == sorted(map(str, files.collect()))


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    write_text_files(_rows(spark, [f"t{i}" for i in range(150)], 2).coalesce(1), str(tmp_path / "n=1"), ("tenant",), 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = read_text_files(spark, str(tmp_path), [f"{tmp_path}/n=1"], ("n", "tenant"), F.lit(True))
    assert found.rdd.getNumPartitions() == tasks and found.count() == 300
    assert "FileScan" not in found._jdf.queryExecution().toString()
