"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Documents are grouped by
normalised length, groups with multiple rows are split by prefix hash, and only the remaining
candidates are hashed in full. Only lengths and hashes are shuffled. Groups are aggregated and
joined back to avoid skew, so a heavily duplicated text is never concentrated in one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import BloomFilter
from starloom.llm.corpus import (
    IDENTITY_FIELDS,
    DOC_KEY,
    with_doc_keys,
    select_kept_docs,
)
from starloom.llm.execution import store, materialize_result
from starloom.llm.units import WHITESPACE
from starloom.operators.lookup import lookup


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def profile_texts(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Compute each row's text lengths and prefix hash for the first two refinement passes."""
    normalised_text = remove_whitespace(F.col("text"))
    return with_doc_keys(docs).select(
        *IDENTITY_FIELDS,
        F.length("text").alias("code_points"),
        F.octet_length(normalised_text).alias("length"),
        F.xxhash64(F.substring(normalised_text, 1, prefix_length)).alias("prefix_hash"),
    )


def group_exact_duplicates(
    docs: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Group duplicates and return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Each group keeps the text with the most code points, with ties broken by lowest id. Null, empty
    and blank texts are treated as equal. ``group_size`` counts all rows, including repeated ones.
    ``text_sha256`` is null when length or prefix already proves the text unique. Pass ``profiles``
    to save a corpus scan if the output of ``profile_texts`` is already stored.
    """

    def compute() -> DataFrame:
        doc_profiles = store(profile_texts(docs)) if profiles is None else profiles
        same_length = _filter_duplicate_groups(doc_profiles, "length")
        with_group_key = same_length.withColumn(
            "group", F.xxhash64("length", "prefix_hash")
        )
        candidates = store(
            _filter_duplicate_groups(with_group_key, "group").select(
                *IDENTITY_FIELDS, "code_points"
            )
        )
        unique_docs = doc_profiles.join(
            store(candidates.select(*DOC_KEY).distinct()), DOC_KEY, "left_anti"
        ).select(
            *IDENTITY_FIELDS,
            F.col("doc_id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"),
        )
        flagged_candidates = _select_canonical_docs(
            store(with_full_hashes(docs, candidates))
        )
        return flagged_candidates.unionByName(unique_docs, allowMissingColumns=True)

    return materialize_result(docs.sparkSession, compute)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of equal texts, preserving all columns."""
    return select_kept_docs(docs, group_exact_duplicates(docs))


def with_full_hashes(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``text_sha256`` to ``candidates``, a DataFrame of document keys.

    A Bloom filter of candidate ids prefilters ``docs`` map-side, which avoids normalising and
    hashing the other documents and never shuffles text.
    """
    bloom_filter = BloomFilter.of(candidates, "doc", candidates.count())
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    digests = (
        bloom_filter.possible_hits(with_doc_keys(docs), "doc")
        .select(*DOC_KEY, digest)
        .distinct()
    )
    return candidates.join(digests, DOC_KEY)


def _filter_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    return lookup(df, duplicate_keys, key, "left_semi")


def _select_canonical_docs(hashed_docs: DataFrame) -> DataFrame:
    sort_key = F.struct((-F.col("code_points")).alias("shortness"), *DOC_KEY, "doc_id")
    groups = hashed_docs.groupBy("text_sha256").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup(hashed_docs, groups, "text_sha256", "inner").select(
        *IDENTITY_FIELDS,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        F.expr("doc = keeper.doc AND variant = keeper.variant").alias("kept"),
        "text_sha256",
    )
