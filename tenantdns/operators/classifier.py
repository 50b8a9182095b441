"""Scoring domain names for malicious verdicts from their characters alone.

Examples are the distinct cleaned domains of attributed queries, labelled 1 when
more than half of their queries drew a malware-class verdict. Features come only from the name:
hashed character 1-, 2- and 3-grams plus a few shape measures (length, share of
digits and vowels, longest consonant run, number of labels). A multinomial naive
Bayes model is trained with Spark ML on the domains outside the held-out split
(CRC-32 of the UTF-8 name divisible by 5) and scores the held-out ones. Training
is one aggregation pass over the examples, so it scales like a group-by.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantdns.functions.domains import clean_domain

# Verdicts that mark a domain as malicious.
MALICIOUS_VERDICTS = ("botnet", "malware", "phish")
HOLDOUT_MODULUS = 5
HASH_FEATURES = 1 << 16


def domain_examples(attributed: DataFrame, malicious=MALICIOUS_VERDICTS) -> DataFrame:
    """``domain, label, held_out`` for every distinct cleaned, non-empty domain."""
    named = attributed.select(clean_domain(F.col("qname")).alias("domain"), "handling", "qname_count") \
        .where(F.col("domain").isNotNull() & (F.col("domain") != ""))
    bad = F.when(F.col("handling").isin(*malicious), F.col("qname_count")).otherwise(0)
    labelled = named.groupBy("domain").agg((2 * F.sum(bad) > F.sum("qname_count")).alias("label"))
    held_out = F.pmod(F.crc32(F.col("domain").cast("binary")), F.lit(HOLDOUT_MODULUS)) == 0
    return labelled.select("domain", F.col("label").cast("double").alias("label"),
                           held_out.alias("held_out"))


def _ngrams(chars: Column, n: int) -> Column:
    size = F.size(chars)
    return F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))),
                       lambda i: F.concat(F.lit(f"{n}:"), F.array_join(F.slice(chars, i, n), "")))


def name_features(examples: DataFrame) -> DataFrame:
    """Adds ``grams`` (character n-grams) and numeric shape columns of ``domain``."""
    name = F.lower(F.col("domain"))
    chars = F.split(name, "")
    length = F.length(name).cast("double")
    digits = F.length(F.regexp_replace(name, "[^0-9]", "")).cast("double")
    vowels = F.length(F.regexp_replace(name, "[^aeiou]", "")).cast("double")
    runs = F.split(name, "[^bcdfghjklmnpqrstvwxz]+")
    longest_run = F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0)).cast("double")
    first_label = F.split(name, r"\.").getItem(0)
    return examples.select(
        "*",
        F.concat(_ngrams(chars, 1), _ngrams(chars, 2), _ngrams(chars, 3)).alias("grams"),
        F.log1p(length).alias("f_length"),
        (digits / F.greatest(length, F.lit(1.0))).alias("f_digits"),
        (vowels / F.greatest(length, F.lit(1.0))).alias("f_vowels"),
        longest_run.alias("f_consonant_run"),
        F.log1p(F.length(first_label).cast("double")).alias("f_first_label"),
        (F.size(F.split(name, r"\.")) - 1).cast("double").alias("f_dots"),
    )


def classifier_pipeline(smoothing: float = 1.0) -> Pipeline:
    numeric = ["f_length", "f_digits", "f_vowels", "f_consonant_run", "f_first_label", "f_dots"]
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="gram_counts", numFeatures=HASH_FEATURES, binary=True),
        VectorAssembler(inputCols=["gram_counts", *numeric], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def score_held_out(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train on the domains outside the held-out split; ``domain, score`` for the held-out ones."""
    featured = name_features(examples)
    model = classifier_pipeline(smoothing).fit(featured.where(~F.col("held_out")))
    scored = model.transform(featured.where(F.col("held_out")))
    return scored.select("domain", vector_to_array("probability")[1].alias("score"))
