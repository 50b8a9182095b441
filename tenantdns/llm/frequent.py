"""Find the digests that occur a least number of times, in bounded memory.

Each task counts digests and sends them off by hash partition. A partition merges what it gets into one
Misra-Gries summary, whose capacity exceeds the partition's mass divided by the least count, so no
frequent digest can drop out. The survivors are bits of a filter of fixed size. Rare digests may pass it
by sharing a bit with a frequent one, so an exact count has to follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLUSH = 1 << 20
SUMMARIES = "part long, digests binary, counts binary"
#: An odd factor that spreads digests over all 64 bits, and its inverse.
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """The powers of a factor from 0 to n - 1, modulo 2**64."""
    found = np.full(n, factor)
    found[:1] = 1
    return np.multiply.accumulate(found)


def mixed(digests: np.ndarray) -> np.ndarray:
    digests = (digests ^ (digests >> np.uint64(32))) * MIX
    return digests ^ (digests >> np.uint64(29))


class Survivors:
    """A filter of 2**bits bits, which tells digests that may be frequent from others that aren't."""

    def __init__(self, bits: int = 27, filled: np.ndarray | None = None):
        self.bits, self.shift = bits, np.uint64(64 - bits)
        self.filled = np.zeros(1 << (bits - 3), np.uint8) if filled is None else filled

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        at = digests >> self.shift
        return (self.filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


@dataclass
class Summary:
    """A Misra-Gries summary of digests, which merges with others.

    Beyond ``capacity`` counters, each loses what the largest one too many holds, and those at zero go. A
    count is too low by at most ``error``, which stays below ``least``; were that not enough, the summary
    would grow instead. Without a capacity it counts exactly.
    """

    capacity: int | None = None
    least: int = 1
    digests: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    error: int = 0
    waiting: list = field(default_factory=list)
    n_waiting: int = 0

    def add(self, digests: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.waiting.append((digests, np.ones(len(digests), np.int64) if counts is None else counts))
        self.n_waiting += len(digests)
        if self.n_waiting > max(FLUSH, len(self.digests)):
            self.merge()

    def merge(self) -> None:
        digests = np.concatenate([self.digests, *(w[0] for w in self.waiting)])
        counts = np.concatenate([self.counts, *(w[1] for w in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(digests):
            return
        order = np.argsort(digests)
        digests = digests[order]
        first = np.flatnonzero(np.concatenate([[True], digests[1:] != digests[:-1]]))
        self.digests, self.counts = digests[first], np.add.reduceat(counts[order], first)
        if self.capacity is not None and len(self.counts) > self.capacity:
            excess = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.error + excess < self.least:
                self.error += excess
                kept = self.counts > excess
                self.digests, self.counts = self.digests[kept], self.counts[kept] - excess

    def flushed(self, split: int) -> pa.RecordBatch:
        """All counts by partition, in the columns of ``SUMMARIES``; the summary starts anew."""
        self.merge()
        bounds = np.searchsorted(self.digests >> np.uint64(63 - split) >> np.uint64(1), np.arange(2 ** split + 1))
        parts = np.flatnonzero(np.diff(bounds))
        cuts = [slice(bounds[p], bounds[p + 1]) for p in parts]
        batch = pa.record_batch({"part": pa.array(parts, pa.int64()), "digests": pa.array([self.digests[c].tobytes() for c in cuts], pa.binary()),
                                 "counts": pa.array([self.counts[c].astype(np.uint32).tobytes() for c in cuts], pa.binary())})
        self.digests, self.counts = self.digests[:0], self.counts[:0]
        return batch


def partitions(spark: SparkSession, mass: int, least: int, counters: int, bits: int) -> int:
    """Into how many partitions, as a power of two, so many digests are split. Each is a range of digests, and of the filter's bits."""
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), mass // (least * counters) + 1)
    return min(bits - 3, (wanted - 1).bit_length())


def merged_survivors(summaries: DataFrame, split: int, least: int, counters: int, before: Survivors) -> Survivors:
    """The filter with those digests added that may occur ``least`` times, from the flushed summaries of all tasks."""
    bits = before.bits

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        for batch in batches:
            for part, digests, counts in zip(*[batch[c].to_pylist() for c in ("part", "digests", "counts")], strict=True):
                merged.setdefault(part, Summary(counters, least)).add(
                    np.frombuffer(digests, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        for part, summary in merged.items():
            summary.merge()
            left = summary.digests[summary.counts + summary.error >= least]
            filled = np.zeros(1 << (bits - split), np.uint8)
            filled[(left >> np.uint64(64 - bits)) & np.uint64(len(filled) - 1)] = 1
            yield pa.record_batch({"part": [part], "filled": [np.packbits(filled, bitorder="little").tobytes()]})

    found = summaries.repartitionById(2 ** split, F.col("part").cast("int")).mapInArrow(merge, "part long, filled binary")
    filled = before.filled.copy()
    for row in found.collect():  # together as large as the filter
        some = np.frombuffer(row["filled"], np.uint8)
        filled[row["part"] * len(some):(row["part"] + 1) * len(some)] |= some
    return Survivors(bits, filled)
