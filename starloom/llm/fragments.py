"""Split texts into fragments to find duplicate windows without emitting one row per window.

A window is a fixed number of consecutive bytes or words. Its anchor is the minimum hash of its
n-grams (a minimizer; Roberts et al., 2004). Identical windows share an anchor, as do most adjacent
windows. A fragment is a run of consecutive windows with the same anchor. Each window belongs to
exactly one fragment, and a fragment whose anchor occurs only once cannot contain a duplicate. This
prunes most of a corpus without shuffling its text, and with no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_minimum,
    hash_spans,
)
from starloom.llm.corpus import DOC_KEY
from starloom.llm.execution import ColumnBatch, select_batch_columns, map_slices, store
from starloom.llm.units import Units

# Identifies a position in the corpus. Sorting by this key gives corpus order.
POSITION_KEY = [*DOC_KEY, "start"]
POSITION_SCHEMA = "doc bigint, variant bigint, start int"


class Fragments(NamedTuple):
    """Fragments in a slice of texts. ``recurs`` flags those whose anchor repeats within them."""

    positions: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class Windowing:
    """Sliding windows of ``window`` units, anchored by n-grams of ``gram`` units."""

    split: Callable[[pa.Array], Units]
    window: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(f"a window of {self.window} has no grams of {self.gram}")

    def fragments(self, units: Units) -> Fragments:
        ngrams_per_window = self.window - self.gram + 1
        ngram_hashes = hash_ngrams(units.symbols, self.gram)
        anchors = sliding_minimum(ngram_hashes, ngrams_per_window)

        text_stops = np.maximum(units.offsets[1:] - self.window + 1, units.offsets[:-1])
        run_starts = np.flatnonzero(run_start_mask(anchors))
        boundaries = np.sort(np.concatenate([run_starts, units.offsets, text_stops]))
        boundaries = boundaries[run_start_mask(boundaries)]
        in_bounds = boundaries[:-1] < text_stops[units.rows_at(boundaries[:-1])]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]

        # Periodic text has the same anchor throughout, so split runs that exceed the usual length.
        n_chunks = (stops - starts - 1) // ngrams_per_window + 1
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * ngrams_per_window
        )
        stops = np.minimum(np.repeat(stops, n_chunks), starts + ngrams_per_window)

        leading_anchor_pos = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
        recurs = np.searchsorted(leading_anchor_pos, stops - 1) > np.searchsorted(
            leading_anchor_pos, starts
        )
        return Fragments(starts, stops - starts, anchors[starts].view(np.int64), recurs)

    def stops(self, positions: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset, in units, of each run of windows."""
        return positions + window_counts + (self.window - 1)


def find_shared_fragments(texts: DataFrame, windowing: Windowing) -> DataFrame:
    """Return the fragments of keyed ``texts`` that may contain a duplicate window.

    Each row has the position key, the ``windows`` count, the ``anchor``, whether the anchor
    ``recurs`` in the fragment, and a content ``digest``. The texts are scanned twice, which is
    cheaper than materializing a row for every fragment.
    """

    def extract_anchors(batch: pa.RecordBatch) -> ColumnBatch:
        fragments = windowing.fragments(windowing.split(batch["text"]))
        return {
            "anchor": np.concatenate(
                [fragments.anchors, fragments.anchors[fragments.recurs]]
            )
        }

    def extract_fragments(batch: pa.RecordBatch) -> ColumnBatch:
        units = windowing.split(batch["text"])
        fragments = windowing.fragments(units)
        row_indices = units.rows_at(fragments.positions)
        stops = windowing.stops(fragments.positions, fragments.windows)
        return select_batch_columns(batch, DOC_KEY, row_indices) | {
            "start": fragments.positions - units.offsets[row_indices],
            "windows": fragments.windows,
            "anchor": fragments.anchors,
            "recurs": fragments.recurs,
            "digest": hash_spans(units.symbols, fragments.positions, stops).view(
                np.int64
            ),
        }

    anchors = map_slices(texts.select("text"), extract_anchors, "anchor bigint")
    shared_anchors = store(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    schema = (
        f"{POSITION_SCHEMA}, windows int, anchor bigint, recurs boolean, digest bigint"
    )
    return map_slices(texts, extract_fragments, schema).join(
        shared_anchors, "anchor", "left_semi"
    )


def deduplicate_fragments(
    texts: DataFrame, fragments: DataFrame, windowing: Windowing
) -> DataFrame:
    """Return the position, metadata and ``content`` of each distinct fragment's first occurrence.

    Fragments are duplicates if both anchor and digest match (128 bits in total). Deduplication
    precedes content extraction, so a passage is extracted once however often it occurs.
    """
    metadata_columns = ["anchor", "digest", "recurs"]

    def extract_content(batch: pa.RecordBatch) -> ColumnBatch:
        units = windowing.split(batch["text"])
        row_indices, doc_fragments = unnest(batch["fragments"])
        starts = units.offsets[row_indices] + doc_fragments["start"].to_numpy()
        return {
            **select_batch_columns(batch, DOC_KEY, row_indices),
            **select_batch_columns(doc_fragments, ["start", *metadata_columns]),
            "content": units.cut(
                starts, windowing.stops(starts, doc_fragments["windows"].to_numpy())
            ),
        }

    earliest = F.min(F.struct(*POSITION_KEY, "windows", "recurs")).alias("earliest")
    first_occurrences = (
        fragments.groupBy("digest", "anchor").agg(earliest).select("*", "earliest.*")
    )
    doc_fragments = F.collect_list(
        F.struct("start", "windows", *metadata_columns)
    ).alias("fragments")
    source_texts = texts.join(
        store(first_occurrences.groupBy(*DOC_KEY).agg(doc_fragments)), DOC_KEY
    )
    schema = f"{POSITION_SCHEMA}, anchor bigint, digest bigint, recurs boolean, content binary"
    return map_slices(source_texts, extract_content, schema)


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten a list-of-structs column into parent row indices and a batch of the structs."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_indices, pa.RecordBatch.from_struct_array(lists.flatten())


def mask_to_spans(units: Units, mask: np.ndarray) -> pa.Array:
    """Return, per text, the ``start`` and ``stop`` of each maximal run where ``mask`` is true."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[units.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    stops = boundaries[1:][is_true_run]
    row_indices = units.rows_at(starts)
    span_bounds = [
        starts - units.offsets[row_indices],
        stops - units.offsets[row_indices],
    ]
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(units.sizes)))
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
