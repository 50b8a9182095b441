"""Delivered files that readers see only through commits.

A delivery root holds folders of files, each written once under a new name, and a log of
commits. A commit names the folders that are current from then on, so a run's files
appear all at once, and merged files take the place of small ones in one step. Whatever
stopped before its commit left folders that no commit names, and nobody reads those.
Earlier snapshots stay readable until their folders are deleted.

A log entry is a small file, one row per run and kind: its size grows with the number of runs, not with
the number of files. It is written under a name of its own and then renamed to its number. The
rename fails if another writer took that number first, so no commit is lost.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.plans.workspace import folder_names
from tenantdns.sinks.files import LINES, PARTITIONS, merge_data_files
from tenantdns.sinks.text_files import read_text_files

#: The folders between a delivery root and its files.
FOLDERS = ("delivery", "run_date", *PARTITIONS)


class CommitConflict(RuntimeError):
    """Another writer committed first; read the newest snapshot and try again."""


@dataclass(frozen=True)
class Entry:
    """A current folder of one kind (lines, rejects or a record about the run) and a run whose rows it holds."""

    run: str
    kind: str
    folder: str


class Deliveries:
    """The delivery root ``root``; snapshots are numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log = spark, root.rstrip("/"), f"{root.rstrip('/')}_commits"

    def new_folder(self) -> str:
        """A path for files to come, which no reader sees before a commit names it."""
        return f"{self.root}/delivery={uuid.uuid4().hex}"

    def new_record_folder(self) -> str:
        """A path for what a run records about itself, apart from the delivered files."""
        return f"{self.root}_records/{uuid.uuid4().hex}"

    def newest(self) -> int:
        """The number of the newest snapshot, 0 before the first commit."""
        return max((int(n.removesuffix(".json")) for n in folder_names(self.spark, self.log) if n.endswith(".json") and n[0] != "."), default=0)

    def entries(self, snapshot: int | None = None) -> list[Entry]:
        """What a snapshot names; by default the newest."""
        snapshot = self.newest() if snapshot is None else snapshot
        if not snapshot:
            return []
        text = self.spark.read.text(f"{self.log}/{snapshot:010d}.json", wholetext=True).first()
        return [Entry(**e) for e in json.loads(text[0])]

    def commit(self, entries: list[Entry], after: int) -> int:
        """Make ``entries`` the next snapshot, if ``after`` is still the newest; returns its number."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        fs = jvm.org.apache.hadoop.fs
        draft, final = fs.Path(f"{self.log}/.{uuid.uuid4().hex}"), fs.Path(f"{self.log}/{after + 1:010d}.json")
        out = draft.getFileSystem(conf).create(draft, False)
        out.write(bytearray(json.dumps([asdict(e) for e in entries]).encode()))
        out.close()
        rename = getattr(fs, "Options$Rename")
        try:
            fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, self.spark.sparkContext._gateway.new_array(rename, 0))
        except Py4JJavaError as error:
            if self.newest() > after:
                raise CommitConflict(f"snapshot {after + 1} of {self.root} exists already") from error
            raise
        return after + 1

    def has_run(self, run: str) -> bool:
        return any(e.run == run for e in self.entries())

    def publish(self, run: str, folder: str, kinds: tuple[str, ...], records: dict[str, str] | None = None) -> int:
        """Add a run's folder, and its ``records`` by kind, to the current ones in one commit; a run is published once."""
        after = self.newest()
        before = self.entries(after)
        if any(e.run == run for e in before):
            raise ValueError(f"run {run} is published already")
        added = dict.fromkeys(kinds, folder) | (records or {})
        return self.commit([*before, *(Entry(run, kind, path) for kind, path in added.items())], after)

    def merge(self, max_lines: int = 1_000_000) -> int:
        """Replace all current data files by few full ones in one commit; rejects stay as they are."""
        after = self.newest()
        before = self.entries(after)
        folder = self.new_folder()
        merge_data_files(self.lines(after), folder, max_lines)
        return self.commit([Entry(e.run, e.kind, folder) if e.kind == LINES else e for e in before], after)

    def files(self, folders: list[str], count: bool = False) -> DataFrame:
        """``value`` of every line in the data files of some folders, or with ``count`` the number of ``lines`` of every file.

        Beside it stand the ``delivery, run_date, kind, tenant, device`` that the names of its folders give.
        """
        # A run without rows leaves a folder without files.
        filled = [f for f in folders if any(n.startswith("run_date=") for n in folder_names(self.spark, f))]
        if not filled:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in FOLDERS) + (", lines long" if count else ", value string"))
        return read_text_files(self.spark, self.root, filled, FOLDERS, F.col("kind") == LINES, count)

    def lines(self, snapshot: int | None = None) -> DataFrame:
        """``tenant, device, run_date, line`` of a snapshot, by default the newest."""
        folders = sorted({e.folder for e in self.entries(snapshot) if e.kind == LINES})
        return self.files(folders).select("tenant", "device", "run_date", F.col("value").alias("line"))

    def history(self) -> DataFrame:
        """``snapshot, tenant, device, run_date, files, lines``: what every snapshot's data files hold.

        Each folder is read once, however many snapshots name it.
        """
        named = sorted({(n, e.folder.rsplit("=", 1)[1]) for n in range(1, self.newest() + 1) for e in self.entries(n) if e.kind == LINES})
        snapshots = self.spark.createDataFrame(named, "snapshot long, delivery string")
        folders = sorted({f"{self.root}/delivery={delivery}" for _, delivery in named})
        held = self.files(folders, count=True).groupBy("delivery", "tenant", "device", "run_date").agg(
            F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
        return held.join(snapshots, "delivery").groupBy("snapshot", "tenant", "device", "run_date").agg(
            F.sum("files").alias("files"), F.sum("lines").alias("lines"))
