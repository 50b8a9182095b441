"""The operators applied to the tables of a dataset folder.

Each query takes ``(spark, folder)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.llm import collocations, extraction, filter_audit, likelihood, mixing, neighbours, packing, passages, quality
from tenantdns.llm import secrets, sharding, simhash, warc
from tenantdns.llm.common import stored, words
from tenantdns.plans.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight and slot there, and its shard once a ninth is added."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(documents, "doc_id", 8) \
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and list the records read back from the archives."""
    pages = _table(spark, folder, "pages")
    target = run_folder(spark, "warc")
    records = warc.read_archives(warc.write_archives(pages, target), target)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def pack_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document, by words, into training sequences of 512 to 8192 words."""
    return packing.pack_documents(_table(spark, folder, "documents"), "doc_id", F.size(words(F.col("text"))))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources 3 : 1 : 2 to one and a half times all words: how much the mix takes of every document."""
    sizes = stored(_table(spark, folder, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    return mixing.with_copies(sizes, F.col("size")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    featured = quality.with_features(_table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text")
    judged = quality.judge_quality(stored(featured, "quality-features"))
    return judged.select("doc_id", *[f"quality.{n}" for n in quality.FEATURES], "quality.base_failed", "quality.kept",
                         "quality.char_distance", "quality.word_distance")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by four-word shingles and four bits."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return simhash.with_components(documents).select("doc_id", "fingerprint", "component_id")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 30 words or more that an earlier document holds already, with their offsets."""
    return passages.repeated_passages(_table(spark, folder, "documents")) \
        .withColumnRenamed("first_key", "first_doc_id")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return _table(spark, folder, "pages").select("page_id", "url", extraction.extract_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every password, token or key in the documents."""
    return secrets.find_secrets(_table(spark, folder, "documents"), secrets.train(secrets.labelled_findings(spark)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def text_likelihoods(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them.

    ``pieces`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return likelihood.score_texts(_table(spark, folder, "documents"), held_out, model)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language, of phrases that occur 100 times or more."""
    return collocations.top_collocations(_table(spark, folder, "documents"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, with labelled good and toxic documents."""
    labels = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return filter_audit.audit_filters(filter_audit.failure_cells(filter_audit.failures(_table(spark, folder, "documents")), labels))
