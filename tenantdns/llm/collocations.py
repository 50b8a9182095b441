"""Mine phrases whose words stand together more often than chance, exactly and in bounded memory.

Only phrases above a least count matter, but most of those in a corpus occur once or twice. So candidates
are found first, in three passes over the texts: words, pairs of words, longer phrases. Each task counts digests
of phrases and sends them off by hash partition. A partition merges what it gets into one Misra-Gries summary,
whose capacity exceeds the partition's mass divided by the least count, so no frequent phrase
can drop out. The survivors are bits of a filter of fixed size, and a phrase counts in the next
pass only if all shorter ones in it survived. A last pass counts the candidates by their words, exactly;
whatever the filter let through in error goes there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import stored
from tenantdns.llm.frequent import FLUSH, MIX, SUMMARIES, UNMIX, Summary, Survivors, merged_survivors, mixed, partitions, powers

_BLOCK = 1 << 22
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.int8)
_KIND[list(b" \t")], _KIND[list(_BREAKS)] = 1, 2
_CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Block:
    """The words of some texts: their bytes, offsets, piece numbers and digests, and each word's language, a number into ``langs``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    digest: np.ndarray
    lang: np.ndarray
    langs: np.ndarray

    def phrases(self, lengths: tuple[int, ...], survivors: Survivors, checked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first words and digests of phrases of the lengths, if all that they hold of up to ``checked`` words survived."""
        digests = mixed(self.digest)
        at = np.arange(len(digests))
        for length in range(1, max(lengths) + 1):
            if length > 1:
                after = at + length - 1
                inside = after < len(self.digest)
                inside[inside] = self.piece[at[inside]] == self.piece[after[inside]]
                # A phrase needs the two that it holds less a word, which start at its first and second word.
                inside[:-1] &= at[1:] == at[:-1] + 1
                inside[-1:] = False
                at, digests = at[inside], mixed(digests[inside] * MIX + self.digest[after[inside]])
            if length <= checked:
                held = survivors.may_hold(digests)
                at, digests = at[held], digests[held]
            if length in lengths:
                yield length, at, digests


def _cut(text: bytes) -> Iterator[bytes]:
    """The text, or if it is long, parts of it that end at breaks, which no phrase crosses."""
    since = 0
    while len(text) - since > _BLOCK and (found := _BREAK.search(text, since + _BLOCK)):
        yield text[since:found.end()]
        since = found.end()
    yield text[since:]


def _block(parts: list[bytes], langs: list[str]) -> Block:
    data = b"\n".join(parts).lower() + b"\n"
    codes = np.frombuffer(data, np.uint8)
    kind = _KIND[codes]
    edges = np.flatnonzero(np.diff((kind == 0).astype(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    # The digest of a word is a difference of one running sum, whose factors grow from byte to byte, divided by the word's first factor.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[codes] * powers(MIX, len(codes)), dtype=np.uint64)])
    digest = mixed((sums[end] - sums[start]) * powers(UNMIX, len(codes))[start])
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), start, side="right")
    names, numbers = np.unique(np.array(langs, object), return_inverse=True)
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
    lang = numbers[text]
    return Block(data, start, end, np.cumsum(kind == 2)[start], digest ^ seeds[lang], lang, names)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts of ``lang, text`` in blocks of about four million bytes."""
    parts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for part in _cut(text):
                parts.append(part)
                langs.append(lang)
                size += len(part)
                if size >= _BLOCK:
                    yield _block(parts, langs)
                    parts, langs, size = [], [], 0
    if parts:
        yield _block(parts, langs)


def _find_survivors(texts: DataFrame, lengths: tuple[int, ...], before: Survivors, least: int, mass: int, counters: int) -> Survivors:
    """The filter after one more pass: phrases of ``lengths`` that may occur ``least`` times, beside those ``before``."""
    split = partitions(texts.sparkSession, mass, least, counters, before.bits)
    known = texts.sparkSession.sparkContext.broadcast(before)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary()
        for block in blocks(batches):
            for _, _, digests in block.phrases(lengths, known.value, lengths[0] - 1):
                summary.add(digests)
            if len(summary.digests) > FLUSH:
                yield summary.flushed(split)
        yield summary.flushed(split)

    return merged_survivors(texts.mapInArrow(count, SUMMARIES), split, least, counters, before)


def count_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                  counters: int = 1 << 20, bits: int = 27) -> DataFrame:
    """``lang, phrase, n``: exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Phrases are joined by single spaces; A to Z are in lower case. The row of an empty phrase holds the number of all words
    of the language. Phrases don't cross ``.,;:!?`` or line ends; null languages are ``und``, and null texts empty. A summary has
    ``counters`` counters, and more partitions are made the more text there is. More ``bits`` let the filter tell more phrases apart.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # A word takes two bytes or more with the blank after it.
    words = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    survivors = Survivors(bits)
    for lengths in ((1,), (2,), tuple(range(3, longest + 1))):
        if lengths and lengths[0] <= longest:
            survivors = _find_survivors(texts, lengths, survivors, least, words * len(lengths), counters)
    known = documents.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"lang": pa.array([k[0] for k in counts], pa.string()), "phrase": pa.array([k[1] for k in counts], pa.binary()),
                                   "n": pa.array(counts.values(), pa.int64())})
            counts.clear()

        for block in blocks(batches):
            for name, n in zip(block.langs, np.bincount(block.lang, minlength=len(block.langs)).tolist(), strict=True):
                counts[name, b""] += n
            for length, at, digests in block.phrases(tuple(range(1, longest + 1)), known.value, longest):
                _, first, n = np.unique(digests, return_index=True, return_counts=True)
                first = at[first]
                for name, since, till, k in zip(block.langs[block.lang[first]], block.start[first].tolist(),
                                                block.end[first + length - 1].tolist(), n.tolist(), strict=True):
                    counts[name, b" ".join(block.data[since:till].split())] += k
            if len(counts) > FLUSH // 2:
                yield from rows()
        yield from rows()

    found = texts.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.octet_length("phrase") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def score_collocations(counts: DataFrame, most_inside: int = 100) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of two words or more, from ``count_phrases``.

    A phrase that occurs ``a`` times is cut in two where ``floor(1000 * a * n / (l * r))`` is least, ``l`` and ``r`` being the counts
    of its parts; the first such cut counts. Phrases go if a longer one holds them in ``most_inside`` percent of their occurrences.
    """
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = counts.where("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), "n")
    several = phrases.where(F.size("words") > 1)
    size = F.size("words")
    cuts = several.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    part = [phrases.select("lang", F.col("words").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]

    def wide(column: str) -> str:
        return f"CAST({column} AS DECIMAL(19, 0))"

    scored = cuts.join(part[0], ["lang", "left"]).join(part[1], ["lang", "right"]).join(totals, "lang").withColumn(
        "score", F.expr(f"CAST(1000 * {wide('a')} AS DECIMAL(19, 0)) * {wide('total')} DIV ({wide('l')} * {wide('r')})"))
    lowest = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    # Counts fall as phrases grow, so it is enough to look at those one word longer.
    holders = several.where(size > 2).select("lang", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n") \
        .groupBy("lang", "words").agg(F.max("n").alias("longer"))
    return lowest.join(holders, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < most_inside * F.col("cut.a"))) \
        .select("lang", F.array_join("words", " ").alias("phrase"), *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])


def top_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best collocations, ties to frequent phrases, then by bytes."""
    scored = score_collocations(stored(count_phrases(documents, text, lang, least), "phrase-counts"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
