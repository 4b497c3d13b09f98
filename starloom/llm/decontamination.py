"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

Texts are compared as lowercase words without punctuation. By default, a document overlaps an item
when 11 of 13 consecutive aligned words match. Exact n-gram matching would miss passages with
occasional substitutions. A spaced seed hashes only the positions selected by its mask, and the
masks are chosen so that at least one seed avoids all substitutions, wherever they occur.

Document and benchmark seeds are joined on their hashes, and each candidate match is verified using
the surrounding context words. A size-bounded Bloom filter drops nearly all non-matching seeds
before the shuffle, and the text itself is never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import HASH_BASE
from starloom.llm.corpus import (
    IDENTITY_FIELDS,
    IDENTITY_SCHEMA,
    DOC_KEY,
    with_doc_keys,
    exclude_docs,
)
from starloom.llm.execution import ColumnBatch, select_batch_columns, map_slices, store
from starloom.llm.units import split_terms

# The Bloom filter has at least one 64-bit word per benchmark seed, up to a cap of 32 MiB.
_MAX_TABLE_BITS = 22
_BITS_PER_SEED = 4
_SEED_SCHEMA = "seed bigint, position bigint, context array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed ``masks`` that detect any ``window``-word match with up to ``substitutions`` mismatches.

    Each mask hashes only the positions marked 1. Mask sets that could miss a match are rejected.
    """

    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window > 32 or any(
            mask != mask.strip("0") or not mask for mask in self.masks
        ):
            raise ValueError(
                "masks must start and end with 1, in a window of up to 32 words"
            )
        shifted_masks = [
            {shift + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(
                    f"the masks miss a window with the places {mismatches} swapped"
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def of_texts(
        self, texts: pa.Array, bloom_filter: np.ndarray | None
    ) -> tuple[np.ndarray, ColumnBatch]:
        """Return source row indices and columns for seeds that pass the optional Bloom filter."""
        terms = split_terms(texts)
        seeds_per_mask = [
            self._of_mask(terms.symbols, mask, bloom_filter) for mask in self.masks
        ]
        seeds, positions, lengths = map(np.concatenate, zip(*seeds_per_mask))
        row_indices = terms.rows_at(positions)
        in_bounds = positions + lengths <= terms.offsets[row_indices + 1]
        seeds = seeds[in_bounds]
        positions = positions[in_bounds]
        row_indices = row_indices[in_bounds]

        context_pos = positions[:, None] + np.arange(-self.reach, self.window)
        is_padding = (context_pos < terms.offsets[row_indices, None]) | (
            context_pos >= terms.offsets[row_indices + 1, None]
        )
        words = terms.symbols.view(np.int64)[np.where(is_padding, 0, context_pos)]
        contexts = pa.array(words.ravel(), mask=is_padding.ravel())
        return row_indices, {
            "seed": seeds.view(np.int64),
            "position": positions - terms.offsets[row_indices],
            "context": pa.FixedSizeListArray.from_arrays(
                contexts, self.reach + self.window
            ),
        }

    @staticmethod
    def _of_mask(
        words: np.ndarray, mask: str, bloom_filter: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        seeds = np.full(max(len(words) - len(mask) + 1, 0), int(mask, 2), np.uint64)
        for offset in _mask_positions(mask):
            seeds += words[offset : offset + len(seeds)]
            seeds *= HASH_BASE
        positions = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        return seeds[positions], positions, np.full(len(positions), len(mask))

    def equal_places(self, context: Column, other: Column) -> Column:
        """Return a bitmask of the positions where the two contexts have the same word."""
        positions = range(self.reach + self.window)
        bits = [F.when(context[i] == other[i], 1 << i).otherwise(0) for i in positions]
        return _bitwise_or_all(bits)

    def overlapping(self, match_mask: Column) -> Column:
        """Keep the bits of ``match_mask`` that fall in a window meeting the match threshold."""
        min_matches = self.window - self.substitutions
        window_mask = (1 << self.window) - 1
        windows = [
            match_mask.bitwiseAND(window_mask << shift)
            for shift in range(self.reach + 1)
        ]
        matching_windows = [
            F.when(F.bit_count(bits) >= min_matches, bits).otherwise(0)
            for bits in windows
        ]
        return _bitwise_or_all(matching_windows)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(
        lambda left, right: left.bitwiseOR(right), values, F.lit(0).cast("long")
    )


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per alignment between a document and a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text``. ``start`` and ``stop`` are the overlap's word
    offsets in the document, and ``item_start`` is its start in the item. Benchmark seeds with the
    same hash and context are deduplicated, keeping the lowest item id and position. Null texts and
    texts with fewer words than the match threshold produce no overlaps.
    """

    def extract_item_seeds(batch: pa.RecordBatch) -> ColumnBatch:
        row_indices, columns = seeds.of_texts(batch["text"], None)
        return select_batch_columns(batch, ["item_id"], row_indices) | columns

    items = benchmark.select(
        benchmark["item_id"].cast("long"), benchmark["text"].cast("string")
    )
    item_seeds = store(
        map_slices(items, extract_item_seeds, f"item_id bigint, {_SEED_SCHEMA}")
        .groupBy("seed", F.col("context").alias("item_context"))
        .agg(F.min(F.struct("item_id", "position")).alias("item"))
    )
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def extract_doc_seeds(batch: pa.RecordBatch) -> ColumnBatch:
        row_indices, columns = seeds.of_texts(batch["text"], bloom_broadcast.value)
        return select_batch_columns(batch, IDENTITY_FIELDS, row_indices) | columns

    doc_seeds = map_slices(
        with_doc_keys(docs), extract_doc_seeds, f"{IDENTITY_SCHEMA}, {_SEED_SCHEMA}"
    )
    candidates = (
        doc_seeds.join(item_seeds, "seed")
        .withColumn(
            "equal", seeds.equal_places(F.col("context"), F.col("item_context"))
        )
        .withColumn("overlap", seeds.overlapping(F.col("equal")))
    )
    context_start = F.when(F.col("overlap") != 0, F.col("position") - seeds.reach)
    return (
        candidates.groupBy(
            *IDENTITY_FIELDS,
            "item.item_id",
            F.expr("item.position - position AS shift"),
        )
        .agg(
            F.min(context_start + F.expr("bit_count((overlap & -overlap) - 1)")).alias(
                "start"
            ),
            F.max(context_start + F.length(F.bin("overlap"))).alias("stop"),
        )
        .dropna(subset="start")
        .select(
            *IDENTITY_FIELDS,
            "item_id",
            "start",
            "stop",
            F.expr("start + shift AS item_start"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (overlapping item count) for each row.

    ``item_id``, ``start`` and ``overlap_words`` describe the longest overlap, with ties broken by
    lowest item id. They are null, null and 0 for an uncontaminated document.
    """
    overlaps = find_overlaps(docs, benchmark, seeds)
    longest = F.min(F.struct(F.expr("start - stop AS shortness"), "item_id", "start"))
    per_item = overlaps.groupBy(*DOC_KEY, "item_id").agg(longest.alias("longest"))
    per_doc = per_item.groupBy(*DOC_KEY).agg(
        F.min("longest").alias("longest"), F.count("*").alias("n")
    )
    return (
        with_doc_keys(docs)
        .join(store(per_doc), DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "longest.item_id",
            "longest.start",
            "coalesce(-longest.shortness, 0) AS overlap_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return exclude_docs(docs, find_overlaps(docs, benchmark, seeds))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter: a seed's high bits select a word, and its low bits the bits to set."""
    index_bits = min(item_seeds.count().bit_length() + 1, _MAX_TABLE_BITS)
    bit_indices = [
        f"cast(shiftrightunsigned(seed, {6 * i}) & 63 AS int)"
        for i in range(_BITS_PER_SEED)
    ]
    bitmask = _bitwise_or_all(
        [F.expr(f"shiftleft(1L, {bit_index})") for bit_index in bit_indices]
    )
    words = item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(bitmask)
    )
    word_indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[word_indices] = values
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds whose bits are all set in the Bloom filter."""
    words = bloom_filter.take(
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    positions = np.flatnonzero(words)
    for i in range(_BITS_PER_SEED):
        bit_indices = (seeds[positions] >> 6 * i) & 63
        positions = positions[(words[positions] >> bit_indices) & 1 == 1]
    return positions
