"""Keys that identify and order documents, and helpers to filter a corpus by those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.execution import store
from starloom.operators.lookup import fits_broadcast

# ``doc`` is the id, with nulls mapped to sort last; ``variant`` is the text hash. Both are non-null.
DOC_KEY = ["doc", "variant"]
IDENTITY_FIELDS = ["doc_id", *DOC_KEY]
IDENTITY_SCHEMA = "doc_id bigint, doc bigint, variant bigint"
_NULL_ID_SENTINEL = (1 << 63) - 1


def _text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _doc_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(
        docs["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL)
    ), F.xxhash64(_text_or_empty(docs))


def with_doc_keys(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the identity columns, ``text`` (empty if null) and any ``extra_columns``."""
    doc, variant = _doc_key_columns(docs)
    identity_columns = (
        docs["doc_id"].cast("long"),
        doc.alias("doc"),
        variant.alias("variant"),
    )
    return docs.select(
        *identity_columns, _text_or_empty(docs).alias("text"), *extra_columns
    )


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on the document key, preserving all columns."""
    return _join_keys(docs, store(excluded.select(*DOC_KEY).distinct()), "left_anti")


def select_kept_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per document flagged ``kept``; ``keep_flags`` has one row per input row.

    If a document's rows differ in other columns, keep the row whose JSON encoding sorts first.
    """
    key_counts = keep_flags.groupBy(*DOC_KEY, "kept").count()
    dropped_or_duplicated = store(key_counts.where("NOT kept OR count > 1"))
    unique_docs = _join_keys(docs, dropped_or_duplicated.select(*DOC_KEY), "left_anti")
    duplicate_keys = dropped_or_duplicated.where("kept").select(*DOC_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _join_keys(docs, duplicate_keys, "left_semi")
    canonical_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_docs.union(
        duplicates.groupBy(*_doc_key_columns(duplicates))
        .agg(canonical_row)
        .select("row.*")
    )


def _join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key, broadcasting ``keys`` when they fit to avoid shuffling text."""
    if fits_broadcast(keys, keys.count()):
        keys = F.broadcast(keys)
    doc, variant = _doc_key_columns(docs)
    return docs.join(keys, (doc == keys["doc"]) & (variant == keys["variant"]), how)
