"""Remove passages that occur in an earlier document, by hashing pieces of normalised text.

Texts are cut at line ends, sentence ends and after the word of the least hash in each
stretch of eight, so a shared passage is cut alike wherever it stands, but for its edges. Pieces reach from cut to cut over a
least number of words and overlap. Each piece's digest is grouped over the corpus; the
occurrence with the smallest document id stays, and runs of later ones that are long enough
go, with their offsets in the original text. A digest's first occurrence is found with
partial aggregation and joined back, so a line that every document holds is a skewed join
key, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import free_name, stored
from tenantdns.llm.frequent import FLUSH, MIX, SUMMARIES, UNMIX, Summary, Survivors, merged_survivors, mixed, partitions, powers

COLUMNS = ("digest", "start", "end", "since", "till")
#: First characters of scripts without spaces and of what follows them: Thai to Tibetan, Burmese, Khmer, kana, Han and its
#: compatibility forms and extensions. Each of their characters counts as a word.
_UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000], np.uint32)
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
_STOPS = np.array([ord(c) for c in ".!?\u3002\uff01\uff1f"], np.uint32)
#: Of so many words in a row, at least one is followed by a cut.
_STRETCH = 8
#: Digests that one partition can count at once.
_COUNTERS = 1 << 20
#: Characters that are worked on together.
_BLOCK = 1 << 21


def _lower(text: str) -> str:
    """In lower case, each character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(low if len(low := c.lower()) == 1 else c for c in text)


def text_units(texts: list[str], least_words: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For each piece its text's number, then its digest, its offsets in that text and its word numbers (from, to).

    Each cut ends a piece, and each start of a sentence or line begins one too; none is shorter than
    ``least_words``. Case and the kind of white space make no difference to a digest.
    """
    opens = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = np.frombuffer(("\n".join(map(_lower, texts)) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    full = ~_BLANK[np.minimum(codes, len(_BLANK) - 1)]
    alone = np.searchsorted(_UNSPACED, codes, side="right") % 2 == 1 if codes.max() >= _UNSPACED[0] else np.zeros(len(codes), bool)
    # A word starts where none goes on, and ends where the next character belongs to another.
    joined = full[1:] & full[:-1] & ~alone[1:] & ~alone[:-1]
    start = np.flatnonzero(full & ~np.concatenate([[False], joined]))
    end = np.flatnonzero(full & ~np.concatenate([joined, [False]])) + 1
    if not len(start):
        return start, dict.fromkeys(COLUMNS, start)
    words = _spans(mixed(codes.astype(np.uint64) + np.uint64(1)), start, end)
    text = np.searchsorted(opens, start, side="right") - 1
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    # A cut stands before the word of its number. Texts, lines and sentences begin at one.
    lines = np.cumsum(codes == ord("\n"))[start]
    begins = np.flatnonzero(np.concatenate([[True], (lines[1:] != lines[:-1]) | np.isin(codes[end[:-1] - 1], _STOPS)]))
    picked = [begins, [len(start)]]
    if len(words) >= _STRETCH:
        least = np.lib.stride_tricks.sliding_window_view(words, _STRETCH).argmin(axis=1)
        whole = np.flatnonzero(text[_STRETCH - 1:] == text[:len(least)])
        picked.append(whole + least[whole] + 1)
    cuts = np.unique(np.concatenate(picked))
    tills = cuts[cuts > 0]
    tills = tills[tills - least_words >= first[text[tills - 1]]]
    sinces = begins[begins + least_words <= first[text[begins] + 1]]
    size = len(start) + 1
    since, till = np.divmod(np.unique(np.concatenate([
        cuts[np.searchsorted(cuts, tills - least_words, side="right") - 1] * size + tills,
        sinces * size + cuts[np.searchsorted(cuts, sinces + least_words)]])), size)
    of = text[since]
    return of, {"digest": _spans(words, since, till).view(np.int64), "start": start[since] - opens[of], "end": end[till - 1] - opens[of],
                "since": since - first[of], "till": till - first[of]}


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Digests of stretches of the values: differences of one running sum with growing factors, divided by the stretch's first factor."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(MIX, len(values)), dtype=np.uint64)])
    return mixed((sums[end] - sums[start]) * powers(UNMIX, len(values))[start])


def _cut(batch: pa.RecordBatch, least_words: int) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """The units of a batch's texts by row of the batch, some texts at a time."""
    held, rows, size = [], [], 0
    for i, text in enumerate(batch["text"].to_pylist()):
        if text:
            held.append(text)
            rows.append(i)
            size += len(text)
        if held and (size >= _BLOCK or i == len(batch) - 1):
            of, units = text_units(held, least_words)
            yield np.array(rows)[of], units
            held, rows, size = [], [], 0


def _repeated_units(documents: DataFrame, key: str, text: str, least_words: int, row: Column) -> DataFrame:
    """``row, key, digest, start, end, since, till`` of the units whose digest may occur again.

    Most units occur once. A first pass over the digests alone tells which do, so that the others are never moved with their offsets.
    """
    none = Survivors()
    n_units = (documents.agg(F.sum(F.length(text))).first()[0] or 0) // 8
    split = partitions(documents.sparkSession, n_units, 2, _COUNTERS, none.bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary()
        for batch in batches:
            for _, units in _cut(batch, least_words):
                summary.add(units["digest"].view(np.uint64))
                if len(summary.digests) > FLUSH:
                    yield summary.flushed(split)
        yield summary.flushed(split)

    digests = documents.select(F.col(text).alias("text")).mapInArrow(count, SUMMARIES)
    repeated = documents.sparkSession.sparkContext.broadcast(merged_survivors(digests, split, 2, _COUNTERS, none))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of, units in _cut(batch, least_words):
                taken = np.flatnonzero(repeated.value.may_hold(units["digest"].view(np.uint64)))
                numbers = [pa.array(units[c][taken].astype(np.int64 if c == "digest" else np.int32)) for c in COLUMNS]
                yield pa.record_batch([*(batch[c].take(pa.array(of[taken])) for c in ("row", "key")), *numbers], names=["row", "key", *COLUMNS])

    key_type = documents.schema[key].dataType.simpleString()
    return stored(documents.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        select, f"row long, key {key_type}, digest long, start int, end int, since int, till int"), "repeated-units")


def _later_runs(each: DataFrame, least_run: int) -> DataFrame:
    """``row, key, start, end, n_words, first_key``: runs of units that occurred before."""
    rank = F.struct(F.col("key").isNull().alias("last"), "key", "row", "since", "till")
    repeated = each.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = each.join(repeated, "digest").where((F.col("row") != F.col("first.row")) | (F.col("since") != F.col("first.since"))
                                                | (F.col("till") != F.col("first.till")))
    # Ends rise with starts, so a run ends where a unit begins beyond the end of the one before.
    order = Window.partitionBy("row").orderBy("since", "till")
    later = later.withColumn("apart", (F.col("since") > F.lag("till").over(order)).cast("int"))
    return later.withColumn("island", F.coalesce(F.sum("apart").over(order), F.lit(0))).groupBy("row", "island").agg(
        F.first("key").alias("key"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("till") - F.min("since")).alias("n_words"), F.min("first.key").alias("first_key")).where(F.col("n_words") >= least_run)


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 8,
                      least_run: int = 20) -> DataFrame:
    """``key, start, end, n_words, first_key``: each passage that an earlier document, or the same one before, holds.

    Offsets count characters of the original text, the end excluded. Texts are compared in
    pieces of ``least_words`` words or some more; runs of fewer than ``least_run`` words are left
    alone. In scripts without spaces each character counts as a word. ``first_key`` is the smallest key among the
    earliest holders of the run's units. Null keys rank last, null and empty texts hold no
    passages, and of repeated rows one counts as the first. Repeated units are written to the shared folder.
    """
    each = _repeated_units(documents, key, text, least_words, F.monotonically_increasing_id())
    return _later_runs(each, least_run).select(
        F.col("key").alias(key), "start", "end", F.col("n_words").cast("int").alias("n_words"), F.col("first_key"))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 8,
                             least_run: int = 20) -> DataFrame:
    """``documents`` with repeated passages cut from the text, and ``removed``, their offsets in the original.

    What counts as repeated is stated at ``repeated_passages``. An input column ``removed`` is replaced.
    """
    documents = documents.drop("removed")
    row, spans_name, of = (free_name(documents, name) for name in ("row_", "spans_", "of_row_"))
    cut = stored(documents.withColumn(row, F.monotonically_increasing_id()), "passage-documents")
    spans = _later_runs(_repeated_units(cut, key, text, least_words, F.col(row)), least_run).groupBy("row") \
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_name)).withColumnRenamed("row", of)
    joined = cut.join(spans, cut[row] == spans[of], "left")
    removed = F.coalesce(spans_name, F.array().cast("array<struct<start:int,end:int>>"))
    # What is left lies between the end of one span and the start of the next.
    kept = F.transform(F.concat(removed, F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end")))),
                       lambda s, i: F.substring(F.col(text), F.coalesce(F.when(i > 0, F.get(removed, i - 1)["end"]), F.lit(0)) + 1,
                                                s["start"] - F.coalesce(F.when(i > 0, F.get(removed, i - 1)["end"]), F.lit(0))))
    return joined.withColumn("removed", removed).withColumn(text, F.when(F.size(removed) > 0, F.array_join(kept, "")).otherwise(F.col(text))) \
        .select(*documents.columns, "removed")
