"""Replace PII with consistent surrogates across a corpus.

Each entity maps to one surrogate wherever it is mentioned, which preserves references within and
across documents. Distinct entities get distinct surrogates, and no surrogate equals a real value in
the corpus. These constraints are enforced with joins and aggregations over the distinct entities;
entities that collide are retried. Only documents with mentions are materialized and shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.llm.corpus import IDENTITY_FIELDS, IDENTITY_SCHEMA, DOC_KEY, with_doc_keys
from starloom.llm.execution import (
    ColumnBatch,
    select_batch_columns,
    map_slices,
    store,
    materialize_result,
)
from starloom.llm.pii.detection import find_mentions, may_have_mentions
from starloom.llm.pii.surrogates import (
    generate_surrogate,
    is_permuted,
    match_mention_format,
)

_ENTITY_KEY = ["kind", "value"]
_MAX_ATTEMPTS = 40
_MENTIONS_TYPE = (
    "array<struct<start: int, stop: int, kind: string, value: string, gender: string>>"
)
_SPANS_TYPE = "array<struct<start: int, stop: int, kind: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with PII replaced, and the surrogate ``spans``.

    Texts without mentions are returned unchanged, and nulls stay null. The result is deterministic
    for a given ``key`` and corpus. Intermediate results contain real PII, so the checkpoint
    directory needs the same access restrictions as the corpus.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = with_doc_keys(docs, docs["text"].cast("string").alias("original"))
    detected = map_slices(
        texts.select(*IDENTITY_FIELDS, F.col("original").alias("text")),
        _detect_mentions,
        f"{IDENTITY_SCHEMA}, text string, mentions {_MENTIONS_TYPE}",
    )
    pii_docs = store(detected.where("size(mentions) > 0"))
    mentions = pii_docs.select(*DOC_KEY, F.inline("mentions"))
    entities = mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))
    replacements = (
        mentions.join(assign_surrogates(entities, key), _ENTITY_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct(*_ENTITY_KEY, "surrogate")).alias("replacements"))
    )
    rewritten = map_slices(
        pii_docs.join(store(replacements), DOC_KEY),
        _rewrite_batch,
        f"doc_id bigint, text string, spans {_SPANS_TYPE}",
    )
    clean_docs = detected.where("size(mentions) = 0")
    return rewritten.union(
        clean_docs.select("doc_id", "text", F.array().cast(_SPANS_TYPE))
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``, using its ``gender``.

    When entities collide on a surrogate, it is assigned to the smallest value. Raises RuntimeError
    if a kind's value space is exhausted, e.g. when a corpus mentions about half of all IP addresses.
    """

    def compute() -> DataFrame:
        pending = store(entities)
        real_values = pending.select("kind", F.col("value").alias("surrogate"))
        assigned: list[DataFrame] = []
        for attempt in range(_MAX_ATTEMPTS):
            candidates = map_slices(
                pending,
                partial(_generate_surrogate_batch, key=key, attempt=attempt),
                "kind string, value string, surrogate string, permuted boolean",
                sized_by="value",
            )
            reserved = union_all([real_values, *(df.drop("value") for df in assigned)])
            grouped = candidates.unionByName(
                reserved, allowMissingColumns=True
            ).groupBy("kind", "surrogate")
            is_available = F.expr(
                "bool_or(permuted) OR bool_and(value IS NOT NULL) AS free"
            )
            assigned.append(
                store(
                    grouped.agg(F.min("value").alias("value"), is_available)
                    .where("free")
                    .drop("free")
                )
            )
            pending = store(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
            if pending.isEmpty():
                return union_all(assigned).select(*_ENTITY_KEY, "surrogate")
        raise RuntimeError(
            f"no surrogate is left for some entities of kind {pending.first().kind}"
        )

    return materialize_result(entities.sparkSession, compute)


def _decode_text(text: pa.Scalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _detect_mentions(batch: pa.RecordBatch) -> ColumnBatch:
    candidate_mask = may_have_mentions(batch["text"]).to_pylist()
    mentions = [
        find_mentions(_decode_text(text)) if is_candidate else []
        for text, is_candidate in zip(batch["text"], candidate_mask)
    ]
    return select_batch_columns(batch, [*IDENTITY_FIELDS, "text"]) | {
        "mentions": mentions
    }


def _generate_surrogate_batch(
    batch: pa.RecordBatch, key: bytes, attempt: int
) -> ColumnBatch:
    entities = batch.to_pylist()
    return select_batch_columns(batch, _ENTITY_KEY) | {
        "surrogate": [
            generate_surrogate(key, **entity, attempt=attempt) for entity in entities
        ],
        "permuted": [
            is_permuted(entity["kind"], entity["value"]) for entity in entities
        ],
    }


def _rewrite_batch(batch: pa.RecordBatch) -> ColumnBatch:
    rows = zip(
        batch["text"], batch["mentions"].to_pylist(), batch["replacements"].to_pylist()
    )
    texts, spans = zip(
        *(_rewrite_text(_decode_text(text), *args) for text, *args in rows)
    )
    return {"doc_id": batch["doc_id"], "text": texts, "spans": spans}


def _rewrite_text(
    text: str, mentions: list[dict], replacements: list[dict]
) -> tuple[str, list]:
    surrogates = {
        (entry["kind"], entry["value"]): entry["surrogate"] for entry in replacements
    }
    parts, spans, cursor, offset = [], [], 0, 0
    for start, stop, kind, value, _ in map(dict.values, mentions):
        surrogate = match_mention_format(
            text[start:stop], kind, surrogates[kind, value]
        )
        parts += [text[cursor:start], surrogate]
        spans.append((start + offset, start + offset + len(surrogate), kind))
        cursor = stop
        offset = offset + len(surrogate) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
