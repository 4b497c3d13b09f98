"""Queries that run the corpus operators with production parameters, given ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Where
an operator returns texts or token ids, its query reports their digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import flag_contaminated
from starloom.llm.exact_dedup import group_exact_duplicates, with_full_hashes
from starloom.llm.language import identify_languages, train_language_model
from starloom.llm.packing import pack_pieces
from starloom.llm.phrase_dedup import remove_repeated_phrases
from starloom.llm.pii.replace import replace_personal_data
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.tokens import Vocabulary, tokenise_into_pieces
from starloom.llm.toxicity import score_toxicity, train_toxicity_model
from starloom.llm.url_filter import classify_urls

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

SURROGATE_KEY_ENV_VAR = "STARLOOM_SURROGATE_KEY"
# Fallback key for sample data only. It is public, so anyone can test guesses against its surrogates.
_SAMPLE_KEY = "sample data only"

_REMOVED_UNITS_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few partitions to use all cores."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return a fold membership predicate based on the CRC-32 of ``doc_id``; nulls never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_bytes(read_documents(spark, folder), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        F.expr(_REMOVED_UNITS_EXPR).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII with surrogates and count the replacements."""
    key = os.environ.get(SURROGATE_KEY_ENV_VAR, _SAMPLE_KEY).encode()
    replaced = replace_personal_data(read_documents(spark, folder), key)
    return replaced.select(
        "doc_id", "text", F.size("spans").alias("n_entities"), "spans"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds ``held_out`` from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the longest match."""
    return flag_contaminated(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    docs = read_table(spark, folder, "documents")
    groups = group_exact_duplicates(docs)
    unhashed = groups.where("text_sha256 IS NULL").drop("text_sha256")
    hashed = groups.where("text_sha256 IS NOT NULL").unionByName(
        with_full_hashes(docs, unhashed)
    )
    return hashed.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def build_packing_manifest(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return each piece's position in the training sequences and the CRC-32 of its token ids."""
    pieces = tokenise_into_pieces(
        docs, Vocabulary.load("byte_bpe_50k.json"), capacity, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the manifest."""
    return build_packing_manifest(read_documents(spark, folder))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word phrases, keeping first occurrences, and return per-document stats."""
    return remove_repeated_phrases(read_documents(spark, folder), min_words=20).select(
        "doc_id",
        "n_words",
        F.expr(_REMOVED_UNITS_EXPR).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_array = F.array([F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(read_table(spark, folder, "pages"), rules).drop("listed")
