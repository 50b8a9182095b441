"""Reject documents whose letters and words are spread unlike those of their language.

Each document gives two histograms: classes of characters, and the commonest words of
its language, which are learned from the corpus itself. Language references are the mean
histograms over the whole corpus. A document is rejected if the Jensen-Shannon distance of
either exceeds its bound, or if it lacks the common words of its language, nearly as a text
without any would; short documents, whose histograms say little, are not judged that way.
Plain counts (length, symbols, repeated lines and repeated word windows) give a base rule
beside it. All of it is built from column functions on one row at a time; only the common
words and the references aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantdns.llm.common import BLANKS, free_name, let, stored, words

#: How many common words each language has at most. With more, short texts differ by chance alone.
COMMON_WORDS = 10
WINDOW = 8
CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+")
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of eight that occur at least twice in the text, the first time included."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(pairs, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.when(i > 0, F.get(s, i - 1)["h"]) == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        new = let(starts, lambda p: F.transform(
            p, lambda x, j: F.coalesce(F.least(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(tokens) > WINDOW, let(_window_hashes(tokens), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0).cast("long")


def _window_hashes(tokens: Column) -> Column:
    """A hash of each window of eight words: hashes of single words joined into those of two, four and eight."""
    hashes, width = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes = let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - width), F.slice(h, width + 1, F.size(h) - width), lambda x, y: F.xxhash64(x, y)))
        width *= 2
    return hashes


def _class_counts(joined: Column) -> Column:
    """How many lower-case letters, capitals, digits, punctuation marks and other characters."""
    def strip(left: Column, patterns: tuple[str, ...], counts: tuple[Column, ...]) -> Column:
        if not patterns:
            return F.array(*counts, F.length(left))
        return let(F.regexp_replace(left, patterns[0], ""), lambda rest: strip(
            rest, patterns[1:], (*counts, F.length(left) - F.length(rest))))

    return strip(joined, CLASSES, ())


def common_words(documents: DataFrame, text: str = "text", language: str = "lang", least_words: int = 100,
                 least_documents: int = 10) -> DataFrame:
    """``language, common``: the words, of letters only and in small ones, that the most documents of a language hold.

    Only documents of ``least_words`` words or more count, each once for a word, so that no text adds to a word by
    repeating it. Languages with fewer than ``least_documents`` of them have no row, as their commonest words may be
    mere topics; nor has the null language. Ties go to the word that sorts first.
    """
    held = let(F.split(F.btrim(F.lower(F.col(text)), F.lit(BLANKS)), "[ \\t-\\r]+"), lambda w: F.when(
        F.size(w) >= least_words, F.concat(F.array_distinct(w), F.array(F.lit("")))))
    # A plain explode would make Spark split every text twice, for a filter on the same array too.
    found = documents.where(F.col(language).isNotNull()) \
        .select(F.col(language).alias("language"), F.explode_outer(held).alias("word")).where("word IS NOT NULL")
    # The empty word stands in every document, so its count is theirs.
    counts = found.groupBy("language", "word").count().where((F.col("word") == "") | F.col("word").rlike(r"^\p{L}+$"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS + 1).groupBy("language").agg(
        F.max("count").alias("documents"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("ranked"))
    return top.where(F.col("documents") >= least_documents).select(
        "language", F.filter(F.col("ranked.word"), lambda w: w != "").alias("common"))


def _common_counts(tokens: Column, common: Column) -> Column:
    """How often each common word occurs, in small letters or capitalised, then all other words."""
    # Most words are told by their length or by one search in a joined list, which is quicker than comparing ten.
    forms = F.array_join(F.concat(common, F.transform(common, F.initcap)), ",")
    longest = F.coalesce(F.array_max(F.transform(common, F.octet_length)), F.lit(0))
    hits = let(F.struct(forms.alias("forms"), longest.alias("longest")), lambda c: F.transform(F.filter(
        tokens, lambda w: (F.octet_length(w) <= c["longest"]) & (F.find_in_set(w, c["forms"]) > 0)), F.lower))
    return let(hits, lambda h: F.concat(
        F.transform(common, lambda w: F.size(F.filter(h, lambda x: x == w))), F.array(F.size(tokens) - F.size(h))))


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0), lambda a, x: a + x), lambda n: F.transform(
        c, lambda x: F.when(n > 0, x / n).otherwise(0.0))))


def text_features(text: Column, common: Column) -> Column:
    """A struct of plain counts and of the histograms ``chars`` and ``common``; a null text counts as empty.

    ``common`` is the array of the common words to count.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(words(text), lambda w: let(F.array_join(w, ""), lambda joined: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.regexp_replace(joined, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        _shares(_class_counts(joined)).alias("chars"),
        _shares(_common_counts(w, common)).alias("common"))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing in common)."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def with_features(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``documents`` with the struct ``features`` of each text.

    Null texts count as empty. An input column named ``features`` is replaced. The texts are read
    twice: once to learn the common words of their languages, and once to count them.
    """
    learned = stored(common_words(documents, text, language), "common-words")
    names = {c: free_name(documents, f"{c}_") for c in learned.columns}
    learned = learned.withColumnsRenamed(names)
    known = F.coalesce(F.col(names["common"]), F.array().cast("array<string>"))
    return documents.join(learned, documents[language] == learned[names["language"]], "left") \
        .withColumn("features", text_features(F.col(text), known)).drop(*names.values())


def language_references(featured: DataFrame, language: str, least_words: int) -> DataFrame:
    """``language, ref_chars, ref_common``: mean histograms over the documents long enough to judge."""
    sizes = {"chars": len(CLASSES) + 1, "common": COMMON_WORDS + 1}
    means = [F.avg(F.get(F.col(f"features.{k}"), F.lit(i))).alias(f"{k}{i}") for k, n in sizes.items() for i in range(n)]
    return featured.where(F.col("features.n_words") >= least_words).groupBy(F.col(language).alias("language")).agg(*means) \
        .select("language", *(F.filter(F.array(*[F.col(f"{k}{i}") for i in range(n)]), lambda x: x.isNotNull()).alias(f"ref_{k}")
                              for k, n in sizes.items()))


def judge_quality(featured: DataFrame, language: str = "lang", least_words: int = 100,
                  most_char_distance: float = 0.3, most_word_distance: float = 0.3, most_lack: float = 0.7) -> DataFrame:
    """The rows of ``with_features`` with a struct ``quality`` in place of ``features``: the plain
    counts, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    The base rule rejects texts under 20 words, null and empty ones too, and texts of which
    over 30% of the words repeat. A text with fewer common words than its language's reference
    may be at most ``most_lack`` times as far from it as a text without any. Distances are null, and reject nothing, for texts of under
    ``least_words`` words. Texts of a null language, or of one too rare to have
    common words, are compared with each other by character classes. ``featured`` is read twice, so store it first if it is dear to make.
    """
    references = stored(language_references(featured, language, least_words), "quality-references")
    name = free_name(featured, "language")
    references = references.withColumnRenamed("language", name)
    judged = featured.join(references, featured[language].eqNullSafe(references[name]), "left")
    f, reference = featured["features"], references["ref_common"]
    enough = f["n_words"] >= least_words
    names = [free_name(featured, n) for n in ("char_distance_", "word_distance_")]
    judged = judged.withColumn(names[0], F.when(enough, js_distance(f["chars"], references["ref_chars"]))) \
        .withColumn(names[1], F.when(enough, js_distance(f["common"], reference)))
    char, word = map(F.col, names)
    failed = (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])
    without_any = F.transform(reference, lambda x, i: F.when(i == F.size(reference) - 1, 1.0).otherwise(0.0))
    lacking = (F.element_at(f["common"], -1) > F.element_at(reference, -1)) & (word > most_lack * js_distance(without_any, reference))
    unlike = F.coalesce(char > most_char_distance, F.lit(False)) | F.coalesce((word > most_word_distance) | lacking, F.lit(False))
    quality = F.struct(*[f[n].alias(n) for n in FEATURES], failed.alias("base_failed"), char.alias("char_distance"),
                       word.alias("word_distance"), (~failed & ~unlike).alias("kept"))
    return judged.select(*[featured[c] for c in featured.columns if c not in ("features", "quality")], quality.alias("quality"))
