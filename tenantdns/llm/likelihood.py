"""Score texts by a unigram model whose vocabulary holds whole words and subword pieces.

An existing subword vocabulary supplies the pieces; how often its tokenizer finds each in the distinct words
of the training texts gives the scores. A word can be cut into pieces in many ways. The forward recursion
over its lattice adds up, in logarithms, the probability of all of them. A word of the
training texts is also an entry of its own, with its share of all tokens less a discount, and
what is discounted is the weight of the spelled words. So the probabilities of all words and of the end of a text
sum to one, and unseen words get a share that fits their spelling.

Words are counted over the whole corpus, so the model grows with it. A bounded number of the most
frequent words is broadcast; all others meet their scores in a join, where none of them is frequent enough to skew it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.llm.common import stored

#: Stands for the end of a text, as no word contains it.
END = b"\n"
DISCOUNT = 0.75
_FLUSH = 500_000
_BLOCK = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """Probabilities of words, summed over all ways to cut them into pieces.

    ``shares`` maps pieces to their share of all pieces; those that begin a word start with a space.
    """

    def __init__(self, shares: dict[bytes, float]):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(1, max(map(len, shares)) + 1):
            pieces = [p for p in shares if len(p) == length]
            digests = np.zeros(len(pieces), np.uint64)
            for codes in np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length).T:
                digests = digests * _FACTOR + codes + np.uint64(1)
            order = np.argsort(digests)
            self.tables.append((digests[order], np.log([shares[pieces[i]] for i in order])))

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability; words of one length are worked on together."""
        found = np.empty(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(words) else ():
            size = int(sizes[group[0]])
            at_once = max(1, _BLOCK // size)
            for some in (group[i:i + at_once] for i in range(0, len(group), at_once)):
                codes = np.frombuffer(b"".join(b" " + words[i] for i in some), np.uint8).reshape(-1, size)
                found[some] = self._forward(np.ascontiguousarray(codes.T))
        return found

    def _scores(self, codes: np.ndarray, starts: int) -> list[np.ndarray]:
        """For each piece length: the score of the piece at each start, minus infinity where there is none."""
        digests, scores = np.zeros(codes.shape, np.uint64), []
        for length, (keys, logs) in enumerate(self.tables, 1):
            reach = len(codes) - length + 1
            if reach <= 0:
                break
            digests = digests[:reach] * _FACTOR + codes[length - 1:] + np.uint64(1)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, digests[:starts]), len(keys) - 1)
                scores.append(np.where(keys[at] == digests[:starts], logs[at], -np.inf))
            else:
                scores.append(np.empty((0, codes.shape[1])))
        return scores

    def _forward(self, codes: np.ndarray) -> np.ndarray:
        """The forward recursion over words of one length, a column each."""
        size = len(codes)
        total = np.full((size + 1, codes.shape[1]), -np.inf)
        total[0] = 0.0
        for first in range(0, size, _BLOCK):
            starts = min(_BLOCK, size - first)
            scores = self._scores(codes[first:first + starts + len(self.tables) - 1], starts)
            for i in range(starts):
                for length, score in enumerate(scores, 1):
                    if i < len(score):
                        end = total[first + i + length]
                        np.logaddexp(end, total[first + i] + score[i], out=end)
        return total[size]


def _tokens(text: bytes | None) -> list[bytes]:
    """Words with A to Z in lower case; ``bytes`` split at exactly space, tab, line ends, vertical tab and form feed."""
    return (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, learned, seen``: how often each word occurs in training texts and in all; ``texts`` has ``text, held_out``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {False: Counter(), True: Counter()}

        def rows() -> Iterator[pa.RecordBatch]:
            for held_out, count in counts.items():
                yield pa.record_batch({"word": pa.array(count.keys(), pa.binary()), "n": pa.array(count.values(), pa.int64()),
                                       "held_out": pa.array([held_out] * len(count), pa.bool_())})
                count.clear()

        for batch in batches:
            for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
                counts[held_out].update(_tokens(text))
                counts[held_out][END] += 1
                if sum(map(len, counts.values())) > _FLUSH:
                    yield from rows()
        yield from rows()

    return texts.mapInArrow(tally, "word binary, n long, held_out boolean").groupBy("word").agg(
        F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n"))).alias("learned"), F.sum("n").alias("seen"))


def learn_pieces(words: DataFrame, model: bytes) -> dict[bytes, float]:
    """Each piece's share of the pieces into which its own tokenizer cuts the distinct training words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(tokenizer.get_piece_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            ids = np.fromiter(chain.from_iterable(tokenizer.encode(texts, num_threads=1)), np.int64)
            total += np.bincount(ids, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"piece": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    trained = words.where((F.col("learned") > 0) & (F.col("word") != F.lit(END))).select("word")
    # At most one row per piece of the vocabulary.
    found = dict(map(tuple, trained.mapInArrow(tally, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()))
    counts: Counter = Counter()
    for i in range(tokenizer.get_piece_size()):
        if tokenizer.is_control(i) or tokenizer.is_unknown(i):
            continue
        name = tokenizer.id_to_piece(i)
        piece = bytes([int(name[3:5], 16)]) if tokenizer.is_byte(i) else name.replace("▁", " ").encode()
        if b" " not in piece[1:]:
            counts[piece] += found.get(i, 0) + 0.01
    for byte in range(256):  # so that every word can be spelled
        counts[bytes([byte])] += 0.01
    total = sum(counts.values())
    return {piece: n / total for piece, n in counts.items()}


@dataclass
class Totals:
    """Training tokens, ends of texts among them, and distinct tokens."""

    tokens: int
    ends: int
    distinct: int


def word_scores(words: DataFrame, totals: Totals, pieces: dict[bytes, float]) -> DataFrame:
    """``word, learned, seen, score``: the model's log10 probability of every word of the corpus, and of the end."""
    weight = (DISCOUNT * (totals.distinct - (totals.ends > 0)) + 1) / (totals.tokens + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(pieces)
        for batch in batches:
            found = batch["word"].to_pylist()
            learned = np.asarray(batch["learned"], float)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(learned - DISCOUNT, 0) / (totals.tokens + 2))
            scores = np.logaddexp(whole, np.log(weight) + lattice.log_probability(found))
            ends = np.fromiter((w == END for w in found), bool, len(found))
            scores[ends] = np.log((totals.ends + 1) / (totals.tokens + 2))
            yield pa.record_batch([*batch.columns, pa.array(scores / np.log(10))], names=[*batch.schema.names, "score"])

    return words.mapInArrow(score, "word binary, learned long, seen long, score double")


def _frequent(scored: DataFrame, most: int) -> dict[bytes, tuple[float, int]]:
    """Score and training count of the most frequent words: at most ``most``, of 64 bytes or less each."""
    short = scored.where(F.octet_length("word") <= 64).withColumn("level", F.floor(F.log2("seen") * 4))
    words, least = 0, None
    for level, n in sorted(short.groupBy("level").count().collect(), reverse=True):
        words += n
        if words > most:
            break
        least = level
    if least is None:
        return {}
    rows = short.where(F.col("level") >= least).select("word", "score", "learned").toArrow()
    return dict(zip(rows["word"].to_pylist(), zip(rows["score"].to_pylist(), rows["learned"].to_pylist(), strict=True), strict=True))


def score_texts(documents: DataFrame, held_out: Column, model: bytes, key: str = "doc_id", text: str = "text",
                most_broadcast: int = 200_000) -> DataFrame:
    """``key, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    The model learns from the texts that aren't ``held_out`` (null: not held out); ``model`` is the content of a
    SentencePiece file. Tokens are the words of a text, A to Z in lower case, and one end. ``n_known`` of them
    occur in training texts. ``score`` is the log10 probability of all tokens, ``base_score`` the
    same under add-a-tenth estimates of whole tokens. Null texts count as empty, and repeated rows get a row each.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = stored(count_words(texts.select("text", "held_out")), "word-counts")
    known = F.col("learned") > 0
    tokens, ends, distinct = counted.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(
        F.sum(F.when(F.col("word") == F.lit(END), F.col("learned"))), F.lit(0)), F.count_if(known)).first()
    totals = Totals(tokens, ends, distinct)
    scored = stored(word_scores(counted, totals, learn_pieces(counted, model)), "word-scores")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(scored, most_broadcast))
    divisor = totals.tokens + 0.1 * (totals.distinct + 1)
    key_type = documents.select(key).schema[0].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over a text's frequent words, and a row for each of its other words."""
        scores = frequent.value
        names = ("row", "word", "n", "texts", "n_tokens", "n_known", "base_score", "score")
        types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        for batch in batches:
            at, rows = [], []

            def table() -> pa.RecordBatch:
                taken = [batch[c].take(pa.array(at, pa.int64())) for c in ("key", "held_out")]
                columns = zip(*rows, strict=True) if rows else [[] for _ in names]
                return pa.record_batch([*taken, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=["key", "held_out", *names])

            for i, value in enumerate(batch["text"].to_pylist()):
                words = Counter(_tokens(value))
                words[END] += 1
                digest = xxhash.xxh64_intdigest(value or b"") - (1 << 63)
                n_tokens = n_known = 0
                base = score = 0.0
                for word, n in words.items():
                    entry = scores.get(word)
                    if entry is None:
                        rows.append((digest, word, n, 0, 0, 0, 0.0, 0.0))
                        at.append(i)
                        continue
                    n_tokens += n
                    score += n * entry[0]
                    base += n * log10(entry[1] + 0.1)
                    n_known += n if entry[1] else 0
                # No word begins like this one, so it joins nothing, and its rows spread over all tasks.
                rows.append((digest, END + digest.to_bytes(8, "big", signed=True), 0, 1, n_tokens, n_known, base - n_tokens * log10(divisor), score))
                at.append(i)
                if len(rows) > _FLUSH:
                    yield table()
                    at.clear()
                    rows.clear()
            yield table()

    parts = texts.mapInArrow(add_up, f"key {key_type}, held_out boolean, row long, word binary, n long, texts long, n_tokens long, "
                                     "n_known long, base_score double, score double")
    others = scored.select("word", "learned", F.col("score").alias("word_score"))
    each = parts.join(others, "word", "left").select(
        "key", "held_out", "row", "texts", (F.col("n_tokens") + F.col("n")).alias("n_tokens"),
        (F.col("n_known") + F.when(known, F.col("n")).otherwise(0)).alias("n_known"),
        (F.col("base_score") + F.coalesce(F.col("n") * F.log10((F.col("learned") + 0.1) / divisor), F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("n") * F.col("word_score"), F.lit(0.0))).alias("score"))
    sums = each.groupBy("key", "held_out", "row").agg(*[F.sum(c).alias(c) for c in ("texts", "n_tokens", "n_known", "base_score", "score")])
    # Rows of equal key and text were added up together.
    single = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("texts"))))
    return single.select(F.col("key").alias(key), "held_out", *[(F.col(c) / F.col("texts")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                         F.lit(totals.tokens).cast("long").alias("train_tokens"), *[(F.col(c) / F.col("texts")).alias(c) for c in ("base_score", "score")])
