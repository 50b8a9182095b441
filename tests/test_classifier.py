"""The domain classifier: held-out split, name-only features and held-out accuracy."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Row
from pyspark.sql import functions as F

from tenantdns.operators.classifier import domain_examples, name_features, score_held_out
from tenantdns.plans.pipeline import Inputs, stages
from tests.conftest import dataset


def test_held_out_split_is_crc32_mod_5(spark):
    import zlib

    rows = [Row(qname=q, handling="normal", qname_count=1) for q in ("a.example.", "b.test", "ünï.example", "c,d.example")]
    df = domain_examples(spark.createDataFrame(rows))
    got = {r.domain: r.held_out for r in df.collect()}
    assert got == {d: zlib.crc32(d.encode("utf-8")) % 5 == 0 for d in ("a.example", "b.test", "ünï.example", "d.example")}


def test_label_is_the_majority_of_queries(spark):
    rows = [("x.test", "normal", 2), ("x.test.", "malware", 1), ("x.test", "phish", 1), ("y.test", "phish", 5),
            ("y.test", "normal", 2), ("y.test", None, 2), ("", "botnet", 1), (None, "botnet", 1)]
    df = spark.createDataFrame(rows, "qname string, handling string, qname_count bigint")
    assert {r.domain: r.label for r in domain_examples(df).collect()} == {"x.test": 0.0, "y.test": 1.0}


def test_features_use_the_name_only(spark):
    df = spark.createDataFrame([Row(domain="ab1.example", label=1.0, held_out=False)])
    row = name_features(df).first()
    assert "1:a" in row.grams and "3:ab1" in row.grams
    assert abs(row.f_digits - 1 / 11) < 1e-9


def test_held_out_auc_on_majority_label(spark):
    """Domains whose rows are mostly malicious are told apart from their names."""
    attributed = stages(Inputs.from_folder(spark, dataset("sf0.01"))).attributed
    examples = domain_examples(attributed).cache()
    scored = score_held_out(examples).join(examples, "domain")
    assert scored.count() == examples.where(F.col("held_out")).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.9
