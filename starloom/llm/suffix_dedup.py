"""Deduplicate byte substrings using suffix arrays built by bucket-pointer refinement.

A single suffix array would be many times larger than the corpus. Equal substrings only need to be
co-located, so fragments that may contain a duplicate are partitioned by anchor, and each task sorts
the suffixes of one bounded batch at a time. Equal substrings are then adjacent, and the earliest
occurrence in each run is kept.

Two steps limit the skew caused by common passages. Identical fragments are deduplicated before the
shuffle, since only the earliest can contain a first occurrence. Anchors that still have too many
distinct fragments are split using longer anchors, up to the full window size.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.frames import union_all
from starloom.llm.arrays import coverage_mask, run_start_mask, find_true_runs
from starloom.llm.corpus import DOC_KEY, with_doc_keys
from starloom.llm.execution import (
    ColumnBatch,
    select_batch_columns,
    map_batches,
    map_slices,
    slice_batches,
    store,
    materialize_result,
)
from starloom.llm.fragments import (
    POSITION_KEY,
    POSITION_SCHEMA,
    Windowing,
    deduplicate_fragments,
    mask_to_spans,
    find_shared_fragments,
    unnest,
)
from starloom.llm.units import split_bytes

# Suffixes are initially bucketed by a prefix the size of one machine word.
_PREFIX_BYTES = 8
# Number of bucket refinement passes. Each pass uses the pointers updated by earlier passes.
_TURNS = 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_fragments: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    "Earlier" means in a previous document or at a lower offset in the same one. Occurrences may
    overlap, never span documents, and are matched against the original input. Returns ``doc_id``,
    ``n_bytes``, ``spans`` (the removed byte ranges) and ``kept`` (the remaining bytes) for each
    row. A span boundary may fall inside a character, so ``kept`` may not be valid UTF-8. Nothing is
    removed from null or short texts.

    ``bucket_fragments`` is the number of distinct fragments above which an anchor is split. It
    mitigates skew and does not affect the result.
    """
    texts = with_doc_keys(docs)
    windowing = Windowing(split_bytes, min_bytes, max(min_bytes // 3, 1))

    def find_marks() -> DataFrame:
        shared_fragments = store(find_shared_fragments(texts, windowing))
        distinct_fragments = store(
            deduplicate_fragments(texts, shared_fragments, windowing).drop(
                "digest", "recurs"
            )
        )
        buckets = _split_oversized_buckets(
            distinct_fragments, windowing, bucket_fragments
        )
        first_occurrences = map_batches(
            buckets.repartition("anchor").sortWithinPartitions("anchor"),
            lambda batches: (
                _find_first_occurrences(table, min_bytes)
                for table in _rebatch_by_anchor(batches)
            ),
            f"{POSITION_SCHEMA}, windows int",
        )
        marks = first_occurrences.withColumn("first", F.lit(True)).unionByName(
            shared_fragments.select(
                *POSITION_KEY, "windows", F.lit(False).alias("first")
            )
        )
        marks_agg = F.collect_set(F.struct("start", "windows", "first")).alias("marks")
        return marks.groupBy(*DOC_KEY).agg(marks_agg)

    return map_slices(
        texts.join(materialize_result(docs.sparkSession, find_marks), DOC_KEY, "left"),
        partial(_remove_duplicate_spans, window=min_bytes),
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>,"
        " kept binary",
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``text``, sorted by the first ``depth`` bytes of each suffix.

    Uses bucket-pointer refinement (Schuermann and Stoye, 2007). Each suffix points to its bucket,
    initially that of its q-gram. A bucket whose suffixes share a ``d``-byte prefix is sorted by the
    pointers at offset ``d``, and its sub-buckets are refined in turn. Pointers are updated
    immediately, so a later bucket that refers to a fully sorted one is resolved in a single step.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(_PREFIX_BYTES, np.uint8)])
    qgrams = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64)
    suffix_array = np.argsort(qgrams)
    # Positions past the end of the text form a resolved sentinel bucket that sorts first.
    pointers = np.zeros(size + depth, np.int64)
    prefix_lengths = np.full(size + depth, depth)
    prefix_lengths[:size] = _PREFIX_BYTES

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket per run of equal keys and return the slots that still need refinement."""
        is_run_start = run_start_mask(keys)
        suffixes = suffix_array[slots]
        pointers[suffixes] = np.maximum.accumulate(np.where(is_run_start, slots + 1, 0))
        is_singleton = is_run_start & np.roll(is_run_start, -1)
        return slots[~is_singleton & (prefix_lengths[suffixes] < depth)]

    unresolved = split_buckets(np.arange(size), qgrams[suffix_array])
    pass_starts = np.searchsorted(
        pointers[suffix_array[unresolved]], np.linspace(0, size, _TURNS, False)
    )
    for slots in np.split(unresolved, pass_starts):
        while len(slots):
            suffixes = suffix_array[slots]
            next_suffixes = suffixes + prefix_lengths[suffixes]
            keys = pointers[suffixes] << 32 | pointers[next_suffixes]
            order = np.argsort(keys)
            prefix_lengths[suffixes] = np.minimum(
                prefix_lengths[suffixes] + prefix_lengths[next_suffixes], depth
            )
            suffix_array[slots] = suffixes[order]
            slots = split_buckets(slots, keys[order])
    return suffix_array


def _split_oversized_buckets(
    fragments: DataFrame, windowing: Windowing, limit: int
) -> DataFrame:
    """Split buckets with more than ``limit`` distinct fragments using longer anchors."""
    within_limit = []
    longer_grams = sorted(
        {windowing.window * 5 // 6, windowing.window} - {0, windowing.gram}
    )
    for gram in longer_grams:
        counts = fragments.groupBy("anchor").count()
        skewed_anchors = store(counts.where(F.col("count") > limit).select("anchor"))
        if skewed_anchors.isEmpty():
            break
        within_limit.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        reanchored = map_slices(
            fragments.join(skewed_anchors, "anchor", "left_semi"),
            partial(_reanchor_fragments, windowing=replace(windowing, gram=gram)),
            f"{POSITION_SCHEMA}, anchor bigint, content binary",
            sized_by="content",
        )
        earliest = reanchored.groupBy("anchor", "content").agg(
            F.min(F.struct(*POSITION_KEY)).alias("place")
        )
        fragments = store(earliest.select("anchor", "content", "place.*"))
    return union_all([*within_limit, fragments])


def _reanchor_fragments(batch: pa.RecordBatch, windowing: Windowing) -> ColumnBatch:
    units = split_bytes(batch["content"])
    fragments = windowing.fragments(units)
    rows = units.rows_at(fragments.positions)
    return select_batch_columns(batch, DOC_KEY, rows) | {
        "start": batch["start"].to_numpy()[rows]
        + fragments.positions
        - units.offsets[rows],
        "anchor": fragments.anchors,
        "content": units.cut(
            fragments.positions, windowing.stops(fragments.positions, fragments.windows)
        ),
    }


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup fragments sorted by anchor into small tables, keeping each anchor's rows together."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content"):
        table = pa.Table.from_batches([*buffered, batch])
        anchors = table["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        buffered = table.slice(last_anchor_start).to_batches()
        if last_anchor_start:
            yield table.slice(0, last_anchor_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_first_occurrences(fragments: pa.Table, window: int) -> ColumnBatch:
    """Return the runs of windows in ``fragments`` that have no earlier occurrence."""
    # Sort in corpus order so that the lowest offset among equal suffixes is the first occurrence.
    (batch,) = (
        fragments.sort_by([(name, "ascending") for name in POSITION_KEY])
        .combine_chunks()
        .to_batches()
    )
    units = split_bytes(batch["content"])
    suffixes = build_suffix_array(units.data, window)
    has_full_window = coverage_mask(
        len(units), units.offsets[:-1], units.offsets[1:] - window + 1
    )
    suffixes = suffixes[has_full_window[suffixes]]
    substrings = (
        sliding_window_view(units.data, window)[suffixes].view(f"V{window}").ravel()
    )
    group_starts = np.flatnonzero(np.append(True, substrings[1:] != substrings[:-1]))
    is_first = np.zeros(len(units), bool)
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    rows, runs = unnest(mask_to_spans(units, is_first))
    starts = runs["start"].to_numpy()
    stops = runs["stop"].to_numpy()
    return select_batch_columns(batch, DOC_KEY, rows) | {
        "start": batch["start"].to_numpy()[rows] + starts,
        "windows": stops - starts,
    }


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    """Remove the windows of shared fragments that are not marked as first occurrences."""
    units = split_bytes(batch["text"])
    rows, marks = unnest(batch["marks"])
    starts = units.offsets[rows] + marks["start"].to_numpy()
    stops = starts + marks["windows"].to_numpy()
    is_first = marks["first"].to_numpy(zero_copy_only=False)
    is_duplicate = coverage_mask(len(units), starts, stops) & ~coverage_mask(
        len(units), starts[is_first], stops[is_first]
    )
    starts, stops = find_true_runs(is_duplicate)
    is_removed = coverage_mask(len(units), starts, stops + window - 1)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": units.sizes,
        "spans": mask_to_spans(units, is_removed),
        "kept": units.keeping(~is_removed),
    }
