"""Pack documents into training sequences of several permitted lengths, by best fit.

Sequences are opened for the largest piece left. Each permitted length that holds it is
tried: it takes the piece, then again and again the one that fits the room left best, and shrinks to the shortest
length that holds its contents. The length of least cost per word is the one
that opens. Packing runs inside each input partition over windows of bounded size, so it
moves no rows between tasks and a partition read again after a loss packs the same way.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTHS = (512, 1024, 2048, 4096, 8192)


def sequence_cost(length: int, attention: float = 1 / 16384) -> float:
    """The cost of training on one sequence: linear layers plus attention, which grows with the square."""
    return length * (1 + attention * length)


def best_filling(left: list[int], room: int) -> list[int]:
    """Which of the sizes, in rising order, to put into a new sequence: the largest, then whichever fits the room left best."""
    taken, end = [], len(left)
    while (end := bisect_right(left, room, 0, end) - 1) >= 0:
        taken.append(end)
        room -= left[end]
    return taken


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size its sequence and offset, then the length of each sequence."""
    holder, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    # Pieces without words fit anywhere, so they share the first sequence.
    order = [i for i in np.argsort(sizes, kind="stable").tolist() if sizes[i]]
    left, fitted = [int(sizes[i]) for i in order], []
    while left:
        options = []
        for length in lengths[bisect_left(lengths, left[-1]):]:
            taken = best_filling(left, length)
            words = sum(left[i] for i in taken)
            shrunk = lengths[bisect_left(lengths, words)]
            options.append((sequence_cost(shrunk) / words, shrunk, taken))
        _, length, taken = min(options)
        at = 0
        for i in taken:  # from the end, so that the others keep their places
            holder[order[i]], offset[order[i]] = len(fitted), at
            at += left[i]
            del order[i], left[i]
        fitted.append(length)
    return holder, offset, np.array(fitted or [lengths[0]], dtype=np.int64)


def pack_documents(documents: DataFrame, key: str, size: Column, lengths: tuple[int, ...] = LENGTHS,
                   window: int = 50_000) -> DataFrame:
    """``key, piece, start, size, sequence, sequence_length, sequence_offset``, one row per piece.

    A document longer than the longest permitted length is cut into pieces of that length
    and a rest; ``start`` is a piece's first word in its document. Every document has at
    least one piece: one of no words (null or empty text) has a single piece of size 0.
    ``sequence`` is unique over the whole result. ``window`` bounds the documents that a
    task holds at once. Repeated rows are packed each for itself.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        for rows in _windows(batches, window):
            sizes = rows["size"].to_numpy(dtype=np.int64)
            pieces = np.maximum(1, -(-sizes // longest))
            row = np.repeat(np.arange(len(rows)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * longest
            part = np.minimum(longest, sizes[row] - start)
            holder, offset, fitted = pack_sizes(part, lengths)
            yield pd.DataFrame({
                key: rows[key].iloc[row].array, "piece": piece, "start": start, "size": part,
                "sequence": first + holder, "sequence_length": fitted[holder], "sequence_offset": offset})
            first += len(fitted)

    numbers = ("piece", "start", "size", "sequence", "sequence_length", "sequence_offset")
    schema = T.StructType([T.StructField(key, documents.schema[key].dataType),
                           *(T.StructField(n, T.LongType()) for n in numbers)])
    # Null keys would turn whole numbers into fractions on the way through pandas, so they travel as text.
    as_text = T.StructType([T.StructField(key, T.StringType()), *schema.fields[1:]])
    return documents.select(F.col(key).cast("string").alias(key), F.coalesce(size, F.lit(0)).cast("long").alias("size")) \
        .mapInPandas(packed, as_text).withColumn(key, F.col(key).cast(schema[key].dataType))


def _windows(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)
