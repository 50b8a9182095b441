"""Write pages to dictionary-compressed WARC archives and read them back.

An archive (``.warc.zst``) starts with a skippable frame that holds a Zstandard
dictionary, trained on the archive's own first records; each record follows as a frame
of its own. Of pages with equal payloads one is stored as a response and the others
as revisits that name it.

Tasks write archives straight to shared storage under names of their own and report
them; the list of reported archives, committed by Spark, is what counts. A task that
is lost or run twice leaves at most a file that no list names.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   smallest_revisit: int = 0, archive_bytes: int = 256 << 20, sample_bytes: int = 4 << 20) -> DataFrame:
    """Archive every page under ``folder``; returns the archives written: ``archive, records``.

    Among equal payloads of at least ``smallest_revisit`` bytes, the page with the smallest
    key (null last, then by url) becomes the response. A null payload is an empty one, a
    null url or key is left out of the record, and a row that repeats gets a record each time.
    An archive is closed once it holds ``archive_bytes``; its dictionary is trained on the
    first ``sample_bytes`` of its records. ``folder`` must be one that all executors reach.
    """
    keyed = pages.select(
        F.col(key).cast("string").alias("page"), F.col(url).alias("uri"),
        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"), F.col(key).alias("order"))
    keyed = keyed.withColumn("digest", F.sha1("body")).withColumn("bytes", F.length("body"))
    rank = F.struct(F.col("order").isNull(), "order", F.col("uri").isNull(), "uri", "page").alias("rank")
    shared = F.col("bytes") >= smallest_revisit
    firsts = keyed.where(shared).groupBy("digest").agg(F.min(rank).alias("rank"), F.any_value("body").alias("body"))
    responses = firsts.select(F.col("rank.page").alias("page"), F.col("rank.uri").alias("uri"), "digest",
                              F.length("body").alias("bytes"), "body") \
        .unionByName(keyed.where(~shared).select("page", "uri", "digest", "bytes", "body"))
    # Revisits need no payload: counts of equal rows, less the one that is the response.
    copies = keyed.where(shared).groupBy("digest", "bytes", rank).agg(F.count(F.lit(1)).alias("n"))
    chosen = copies.groupBy("digest").agg(F.min("rank").alias("first"))
    revisits = copies.join(chosen, "digest") \
        .withColumn("n", F.col("n") - (F.col("rank") == F.col("first")).cast("int")).where("n > 0") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    records = responses.select("page", "uri", "digest", "bytes", "body", F.lit(0).alias("copy"),
                               F.lit(None).cast("string").alias("first_page"), F.lit(None).cast("string").alias("first_uri")) \
        .unionByName(revisits.select(
            F.col("rank.page").alias("page"), F.col("rank.uri").alias("uri"), "digest", "bytes",
            F.lit(None).cast("binary").alias("body"), "copy",
            F.col("first.page").alias("first_page"), F.col("first.uri").alias("first_uri")))
    folder = shared_path(pages.sparkSession, folder)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = (record_bytes(row, date) for batch in batches for row in batch.itertuples(index=False))
        store, root = storage(folder)
        store.create_dir(root, recursive=True)
        for first in frames:
            name = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(name) as out:
                n = write_archive(first, frames, out, archive_bytes, sample_bytes)
            yield pd.DataFrame({"archive": [name], "records": [n]})

    listed = f"{folder}/archives"
    records.mapInPandas(write, "archive string, records long").write.parquet(listed)
    return pages.sparkSession.read.schema("archive string, records long").parquet(listed)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, with its payload (null for a revisit).

    Columns: ``page, uri, record_type, payload_digest, payload_bytes, refers_to, payload``;
    digests are upper-case base32 SHA-1, and ``refers_to`` is the page that holds the payload.
    """
    folder = shared_path(archives.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = storage(folder)
        for name in (name for batch in batches for name in batch["archive"]):
            held, size = [], 0
            with store.open_input_stream(name) as source:
                for record in archive_records(source):
                    held.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pd.DataFrame(held)
                        held, size = [], 0
            if held:
                yield pd.DataFrame(held)

    # Names are tiny, so only a fixed number of partitions keeps Spark from reading all archives in one task.
    return archives.select("archive").repartition(max(1, archives.count())).mapInPandas(
        read, "page string, uri string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to string, payload binary")


def shared_path(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme: one without goes to the file system that Spark uses by default, not to each executor's own disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder names, and the folder's path there."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def record_id(page: str | None, uri: str | None, digest: str, copy: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest} {copy} {uri}').urn}>"


def base32_digest(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def record_bytes(row, date: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP header, which states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.bytes}\r\n\r\n".encode()
    revisit = row.body is None
    block = http if revisit else http + row.body
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(row.page, row.uri, row.digest, row.copy),
        "WARC-Date": date, "WARC-Target-URI": row.uri, "WARC-Payload-Digest": f"sha1:{base32_digest(row.digest)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block), "Page-ID": row.page}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(row.first_page, row.first_uri, row.digest, 0),
                   "WARC-Refers-To-Target-URI": row.first_uri, "Refers-To-Page-ID": row.first_page}
    # A line end inside a value would start another field.
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', lambda m: f'%{ord(m[0]):02X}', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archive(first: bytes, more: Iterator[bytes], out, archive_bytes: int, sample_bytes: int) -> int:
    """Write one archive of ``first`` and as many further records as it takes; returns their number."""
    sample, size = [first], len(first)
    while size < sample_bytes and (record := next(more, None)) is not None:
        sample.append(record)
        size += len(record)
    words = train_dictionary(sample)
    if words is not None:
        content = words.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=words)
    n = 0
    while sample:
        for record in sample:
            out.write(compressor.compress(record))
        n += len(sample)
        sample = [record] if out.tell() < archive_bytes and (record := next(more, None)) is not None else []
    return n


def train_dictionary(records: list[bytes], size: int = 64 << 10) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share; none where they are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def archive_records(source) -> Iterator[dict]:
    """The records of one archive, read as a stream."""
    head = source.read(8)
    words = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        words, head = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1])), b""
    stream = _Joined(head, source)
    with zstandard.ZstdDecompressor(dict_data=words).stream_reader(stream, read_across_frames=True) as plain:
        lines = _Lines(plain)
        while lines.line() == "WARC/1.1":
            fields = lines.fields()
            block = _Lines(None, lines.take(int(fields["Content-Length"])))
            block.line()
            http = block.fields()
            revisit = fields["WARC-Type"] == "revisit"
            yield {"page": fields.get("Page-ID"), "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                   "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                   "payload_bytes": int(http["Content-Length"]), "refers_to": fields.get("Refers-To-Page-ID"),
                   "payload": None if revisit else block.rest()}
            lines.take(4)


class _Joined:
    """A stream with some bytes put back before it."""

    def __init__(self, head: bytes, source):
        self.head, self.source = head, source

    def read(self, n: int = -1) -> bytes:
        if self.head:
            head, self.head = self.head, b""
            return head
        return self.source.read(n)


class _Lines:
    """Lines and counted bytes from a stream."""

    def __init__(self, stream, held: bytes = b""):
        self.stream, self.held, self.at = stream, held, 0

    def _more(self, n: int = 1 << 20) -> bool:
        new = self.stream.read(max(n, 1 << 20)) if self.stream else b""
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def line(self) -> str | None:
        while (end := self.held.find(b"\r\n", self.at)) < 0:
            if not self._more():
                return None
        text, self.at = self.held[self.at:end].decode(), end + 2
        return text

    def fields(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.partition(": ")
            found[name] = value
        return found

    def take(self, n: int) -> bytes:
        while len(self.held) - self.at < n and self._more(n):
            pass
        part, self.at = self.held[self.at:self.at + n], self.at + n
        return part

    def rest(self) -> bytes:
        return self.held[self.at:]
