"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts get fingerprints with a small Hamming distance. Only fingerprints are shuffled, not
texts. They are deduplicated before the search, linked to nearby fingerprints using the Gray-order
index, and grouped by connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.arrays import concat_ranges
from starloom.llm.corpus import (
    IDENTITY_FIELDS,
    IDENTITY_SCHEMA,
    DOC_KEY,
    with_doc_keys,
    select_kept_docs,
)
from starloom.llm.execution import (
    ColumnBatch,
    select_batch_columns,
    map_slices,
    store,
    materialize_result,
)
from starloom.llm.gray_index import find_hamming_links
from starloom.llm.units import split_words
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
# Lookup table of the eight bits of each byte value, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each row's SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_slices(
        with_doc_keys(docs), compute, f"{IDENTITY_SCHEMA}, fingerprint bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates and return each row's ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Zero is not
    special-cased, so all texts with no words fall into one group. ``component_id`` is the smallest
    document id in the connected component, and only that document is kept.
    """

    def compute() -> DataFrame:
        fingerprints = store(fingerprint_texts(docs, shingle_words))
        edges = find_hamming_links(
            store(fingerprints.select("fingerprint").distinct()), max_distance
        )
        with_roots = lookup(
            fingerprints,
            find_connected_components(edges).toDF("fingerprint", "root"),
            "fingerprint",
        )
        with_roots = store(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        first_docs = with_roots.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        )
        return lookup(with_roots, first_docs, "root", "inner").select(
            *IDENTITY_FIELDS,
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            F.expr("doc = first.doc AND variant = first.variant").alias("kept"),
        )

    return materialize_result(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first row of each near-duplicate group, preserving all columns."""
    return select_kept_docs(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> ColumnBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    shingle_counts = np.maximum(
        words.sizes - shingle_words + 1, np.minimum(words.sizes, 1)
    )
    rows = np.repeat(np.arange(len(batch)), shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = words.bounds[first_words]
    stops = (
        words.bounds[np.minimum(first_words + shingle_words, words.offsets[rows + 1])]
        - 1
    )
    data = words.data.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(data[a:b], _SEED)
            for a, b in zip(starts.tolist(), stops.tolist())
        ],
        "<u8",
    )
    # Count byte values rather than individual bits, which takes 8 passes instead of 64.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    packed = np.packbits(majority, axis=1, bitorder="little")
    return select_batch_columns(batch, IDENTITY_FIELDS) | {
        "fingerprint": packed.view("<i8").ravel()
    }
