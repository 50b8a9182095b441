"""Likelihoods, collocations and the filter audit against plain versions of the same rules, on texts made up for the tests."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantdns.llm import collocations, filter_audit, likelihood
from tenantdns.llm.frequent import Summary
from tests.conftest import spark

__all__ = ["spark"]
DOCS = "doc_id long, text string, lang string, source string, good int, toxic int, word string, key string, phrase string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids, texts and languages, empty and long texts, repeated rows, and columns named like those of the operators."""
    rng = random.Random(4)

    def prose(n, of=30):
        return "".join(f"{rng.choice('aBcdé')}{rng.randrange(of)}" + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))

    texts = [prose(rng.randrange(1, 90)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1], None, "", " ", "x", "THE CAT # SAT", "a a a a a a", prose(20_000), "ü" * 3000, "new york city " * 40]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s0", "s0", "s1", None]), rng.choice([0, 1, None]), rng.choice([0, 1]), "w", "k", "p")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, texts[7], "en", "s1", 1, 1, "w", "k", "p")], DOCS)


# --- collocations ----------------------------------------------------------------------

def plain_collocations(rows, least, most):
    counts, totals = Counter(), Counter()
    for row in rows:
        lang = row["lang"] or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(found)
            counts.update((lang, *found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    frequent = {k: n for k, n in counts.items() if n >= least}
    out = []
    for (lang, *phrase), a in frequent.items():
        if len(phrase) < 2 or any(100 * n >= 100 * a for (other, *longer), n in frequent.items() if other == lang and len(longer) > len(phrase)
                                  and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))):
            continue
        score, k = min((1000 * a * totals[lang] // (counts[lang, *phrase[:k]] * counts[lang, *phrase[k:]]), k) for k in range(1, len(phrase)))
        out.append((lang, " ".join(phrase), a, counts[lang, *phrase[:k]], counts[lang, *phrase[k:]], totals[lang], score))
    ranked = []
    for lang in totals:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:most]
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("least", [3, 12])
def test_collocations_match_a_plain_count(docs, least):
    found = collocations.top_collocations(docs, least=least, most=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs.collect(), least, 50)
    assert collocations.top_collocations(docs.limit(0)).count() == 0


def test_few_counters_and_a_crowded_filter_lose_nothing(docs):
    exact = {tuple(r) for r in collocations.count_phrases(docs, least=9).collect()}
    assert {tuple(r) for r in collocations.count_phrases(docs, least=9, counters=64, bits=9).collect()} == exact


def test_merged_summaries_keep_every_frequent_digest():
    rng = np.random.default_rng(1)
    digests = np.concatenate([rng.integers(0, 1 << 60, 40_000), np.repeat(np.arange(50), 60)]).astype(np.uint64)
    rng.shuffle(digests)
    summary = Summary(capacity=len(digests) // 60 + 1, least=60)
    for part in np.split(digests, 43):
        summary.add(part)
        summary.merge()
    assert len(summary.digests) <= summary.capacity and 0 < summary.error < 60
    assert set(range(50)) <= set(summary.digests[summary.counts + summary.error >= 60].tolist())


def test_long_texts_are_cut_only_between_phrases(monkeypatch):
    text = b"one two three. four five, six seven eight nine " * 9
    whole = [b.strip() for b in re.split(rb"[.,]", text)]
    monkeypatch.setattr(collocations, "_BLOCK", 20)
    parts = list(collocations._cut(text))
    assert b"".join(parts) == text and len(parts) > 5
    assert [b.strip() for p in parts for b in re.split(rb"[.,]", p) if b.strip()] == whole


def test_products_beyond_64_bits_are_exact(spark):
    n, a, left, right = 10**15 + 7, 10**12 + 1, 10**12 + 9, 10**13 + 3
    counts = spark.createDataFrame([("en", "", n), ("en", "a b", a), ("en", "a", left), ("en", "b", right)], "lang string, phrase string, n long")
    assert collocations.score_collocations(counts).first()["score"] == 1000 * a * n // (left * right)


# --- likelihood --------------------------------------------------------------------------

def plain_probability(word, shares):
    """Sums over every way to cut the word, one by one."""
    if not word:
        return 1.0
    return sum(shares.get(word[:i], 0.0) * plain_probability(word[i:], shares) for i in range(1, len(word) + 1))


def test_lattice_adds_up_all_segmentations():
    shares = {b" ": .1, b" a": .1, b" ab": .05, b"a": .2, b"b": .2, b"ab": .1, b"ba": .05, b"bab": .01}
    words = [b"", b"a", b"ab", b"abab", b"bbbb", b"babab", b"ac"]
    found = np.exp(likelihood.PieceLattice(shares).log_probability(words))
    assert found == pytest.approx([plain_probability(b" " + w, shares) for w in words])


def test_long_words_are_scored_like_short_ones(monkeypatch):
    lattice = likelihood.PieceLattice({b" ": .2, b"a": .3, b"aaa": .1, b"b": .4})
    words = [b"ab" * 40, b"a" * 80, b"b"]
    whole = lattice.log_probability(words)
    monkeypatch.setattr(likelihood, "_BLOCK", 7)
    assert lattice.log_probability(words) == pytest.approx(whole)
    assert np.isfinite(lattice.log_probability([b"ba" * 20_000])).all()


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("most", [0, 10, 200_000])
def test_text_scores_match_plain_sums(docs, model, most):
    held_out = F.col("doc_id") % 5 == 0
    found = likelihood.score_texts(docs, held_out, model, most_broadcast=most).collect()
    tokens = {i: [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) if w] + ["\n"]
              for i, r in enumerate(docs.collect())}
    keys = [r["doc_id"] for r in docs.collect()]
    learned = Counter(w for i, ws in tokens.items() if keys[i] is None or keys[i] % 5 for w in ws)
    total, distinct = sum(learned.values()), len(learned)
    base = [sum(math.log10((learned[w] + .1) / (total + .1 * (distinct + 1))) for w in ws) for ws in tokens.values()]
    expected = sorted((k is not None, k or 0, len(ws), sum(learned[w] > 0 for w in ws), total, round(b, 4)) for k, ws, b in zip(keys, tokens.values(), base))
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["held_out"] == (r["doc_id"] is not None and r["doc_id"] % 5 == 0) for r in found)
    assert all(-math.inf < r["score"] < 0 for r in found)


def test_model_prefers_unseen_words_spelled_like_seen_ones(spark, model):
    rng = random.Random(2)
    def words(parts):
        return " ".join("".join(rng.choice(parts) for _ in range(4)) for _ in range(200))
    rows = [(i, words(["tion", "ing", "er", "th"])) for i in range(20)] + [(100, words(["tion", "ing", "er", "th"]) + " zz"), (101, words(["qx", "zv", "jk", "wq"]) + " zz")]
    scores = {r["doc_id"]: r["score"] / r["n_tokens"] for r in likelihood.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100, model).collect()}
    assert scores[100] > scores[101] + 2


def test_word_probabilities_add_up_to_one_at_most(docs, model):
    words = likelihood.count_words(docs.select(F.col("text").cast("binary").alias("text"), F.lit(False).alias("held_out")))
    rows = words.collect()
    totals = likelihood.Totals(sum(r["learned"] for r in rows), docs.count(), len(rows))
    scored = likelihood.word_scores(words, totals, likelihood.learn_pieces(words, model))
    assert 0.5 < scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] <= 1


def test_empty_tables_and_corpora_without_training_texts(docs, model):
    assert likelihood.score_texts(docs.limit(0), F.lit(False), model).count() == 0
    assert {r["train_tokens"] for r in likelihood.score_texts(docs, F.lit(True), model).collect()} == {0}


# --- filter audit --------------------------------------------------------------------------

def plain_audit(rows):
    seen, fails = set(), []
    for r in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"])):
        text = r["text"] or ""
        found = [w for w in re.split("[ \t-\r]+", text) if w]
        failed = {"A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        fails.append((r["source"] or "", {f for f, v in failed.items() if v}, r["good"] == 1, r["toxic"] == 1))
    out, removed = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in itertools.permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                removed[part, name] += len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), sum(f[0] == part and name in f[1] for f in fails) - len(gone),
                                                   sum(f[0] == part and f[1] == {name} for f in fails), sum(f[2] for f in gone), sum(f[3] for f in gone))
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def failure_cells(documents):
    labels = documents.select(F.col("doc_id").alias("key"), "good", "toxic").where("key IS NOT NULL").dropDuplicates(["key"])
    return filter_audit.failure_cells(filter_audit.failures(documents), labels)


def test_audit_matches_filters_applied_one_by_one(docs):
    docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(failure_cells(docs)).collect()}
    expected = plain_audit(docs.collect())
    assert len(found) == 600 * docs.select("source").distinct().count()
    assert found == expected


def test_audit_of_repeated_ids_keeps_one_of_each_text_and_takes_empty_tables(docs):
    cells = failure_cells(docs)
    assert cells.where("mask >= 16").agg(F.sum("rows")).first()[0] == docs.count() - docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert filter_audit.audit_filters(failure_cells(docs.limit(0))).count() == 0
