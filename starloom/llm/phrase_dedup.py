"""Remove repeated word sequences with sharded Aho-Corasick automata.

The first step identifies repeated passages and the earliest position of each. Fragments that occur
more than once are used as passages directly. Distinct fragments that share an anchor are compared
window by window. Every repeated window is therefore covered by some passage.

The number of passages grows with the corpus, so they cannot fit in one automaton, and scanning every
text with many automata would be quadratic. Instead, documents are hash-partitioned into shards of a
few megabytes. Each shard builds an automaton from the passages it repeats and scans its documents
in a single pass. Even a heavily duplicated passage costs only one row per shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import coverage_mask, run_start_mask
from starloom.llm.corpus import DOC_KEY, with_doc_keys
from starloom.llm.execution import (
    ColumnBatch,
    map_batches,
    slice_batches,
    store,
    materialize_parts,
)
from starloom.llm.fragments import (
    POSITION_KEY,
    Windowing,
    deduplicate_fragments,
    mask_to_spans,
    find_shared_fragments,
)
from starloom.llm.units import Words, split_words
from starloom.operators.lookup import lookup
from starloom.settings import get_shuffle_partitions


def remove_repeated_phrases(
    docs: DataFrame, min_words: int = 20, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. Positions are ordered by
    document, then by word offset. Occurrences may overlap, never cross documents, and are matched
    against the original input. Returns ``doc_id``, ``n_words``, ``spans`` (the removed word ranges)
    and ``text`` (the remaining words joined by single spaces). A null text has no words.

    ``shard_bytes`` is the amount of text per automaton. It bounds memory and has no effect on the
    result.
    """
    texts = with_doc_keys(docs)
    windowing = Windowing(split_words, min_words, max(min_words * 2 // 5, 1))
    num_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    shard = F.pmod(F.xxhash64(*DOC_KEY), F.lit(num_shards)).cast("int").alias("shard")
    passages = materialize_parts(
        docs.sparkSession, _find_repeated_passages(texts, windowing, shard)
    )

    combined = texts.select("*", shard, F.lit(True).alias("is_document")).unionByName(
        passages.withColumn("is_document", F.lit(False)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        min(num_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard", "is_document"),
        _scan_shards,
        "doc_id bigint, n_words bigint, spans array<struct<start: bigint, stop: bigint>>,"
        " text string",
    )


def _find_repeated_passages(
    texts: DataFrame, windowing: Windowing, shard: Column
) -> Iterator[DataFrame]:
    """Yield DataFrames with each passage's ``text`` and earliest position, per shard repeating it."""
    shared = store(find_shared_fragments(texts, windowing))
    distinct = deduplicate_fragments(texts, shared, windowing)
    distinct = store(
        distinct.withColumn("text", F.col("content").cast("string")).drop("content")
    )

    anchor_flags = distinct.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR bool_or(recurs) AS mixed")
    )
    candidates = lookup(
        distinct, anchor_flags.where("mixed").select("anchor"), "anchor", "left_semi"
    )
    windows = _explode_windows(store(candidates), windowing.window)
    bounds = F.min(F.struct(*POSITION_KEY)).alias("earliest"), F.max(
        F.struct(*POSITION_KEY)
    ).alias("latest")
    repeated_windows = (
        windows.groupBy("digest", "text").agg(*bounds).where("earliest < latest")
    )
    repeated_windows = store(repeated_windows.select("digest", "text", "earliest.*"))
    yield _assign_to_later_shards(windows, repeated_windows, ["digest"], shard)
    yield _assign_to_later_shards(shared, distinct, ["digest", "anchor"], shard)


def _explode_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Return one row per sliding window of each fragment. Fragment texts must end in a space."""
    tokenized = fragments.select(*POSITION_KEY, F.split("text", " ").alias("words"))
    shifts = F.sequence(F.lit(0), F.size("words") - window - 1)
    text = F.array_join(F.slice("words", F.col("shift") + 1, window), " ")
    return tokenized.withColumn("shift", F.explode(shifts)).select(
        *DOC_KEY,
        F.expr("start + shift AS start"),
        text.alias("text"),
        F.xxhash64(text).alias("digest")
    )


def _assign_to_later_shards(
    occurrences: DataFrame, passages: DataFrame, join_keys: list[str], shard: Column
) -> DataFrame:
    """Assign each passage to every shard in which it occurs after its earliest position."""
    latest = occurrences.groupBy(*join_keys, shard).agg(
        F.max(F.struct(*POSITION_KEY)).alias("latest")
    )
    assignments = latest.join(passages, join_keys).where(
        F.struct(*POSITION_KEY) < F.col("latest")
    )
    return assignments.select("shard", *POSITION_KEY, "text")


def _scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Build each shard's automaton and remove repeated passages from its documents.

    A shard's passages must precede its documents, which are streamed and need not fit in memory.
    """
    for _, shard_slices in groupby(_split_by_shard_and_kind(batches), itemgetter(0)):
        automaton = _PassageAutomaton([])
        for is_document, group in groupby(shard_slices, itemgetter(1)):
            group_batches = map(itemgetter(2), group)
            if is_document:
                yield from map(automaton.cut_repeats, group_batches)
            else:
                automaton = _PassageAutomaton(group_batches)


def _split_by_shard_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in slice_batches(batches):
        shards = batch["shard"].to_numpy()
        is_document = batch["is_document"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(run_start_mask(shards) | run_start_mask(is_document))
        for start, stop in pairwise([*starts, len(batch)]):
            yield shards[start], is_document[start], batch.slice(start, stop - start)


class _PassageAutomaton:
    """Aho-Corasick matcher that finds occurrences of passages after their earliest positions.

    Each word is encoded as one letter derived from its hash, which makes the automaton six times
    smaller than a character-level one. Each match is then verified byte for byte.
    """

    def __init__(self, passages: Iterable[pa.RecordBatch]):
        positions_by_pattern = defaultdict(dict)
        for batch in passages:
            words = split_words(batch["text"])
            encoded = self._spell(words)
            contents = words.cut(words.offsets[:-1], words.offsets[1:]).to_pylist()
            positions = zip(*(batch[name].to_numpy().tolist() for name in POSITION_KEY))
            spans = pairwise(words.offsets.tolist())
            for (start, stop), content, position in zip(spans, contents, positions):
                # A passage can appear as both a fragment and a window, with different positions.
                earliest_positions = positions_by_pattern[encoded[start:stop]]
                earliest_positions[content] = min(
                    position, earliest_positions.get(content, position)
                )
        self._automaton = ahocorasick.Automaton()
        for pattern, positions_by_content in positions_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), positions_by_content))
        self._automaton.make_automaton()

    @staticmethod
    def _spell(words: Words) -> str:
        """Encode each word as one letter, using the top four bits of its hash.

        A 16-letter alphabet distinguishes passages well and keeps the automaton's fan-out low.
        """
        return ((words.symbols >> 60).astype(np.uint8) + ord("a")).tobytes().decode()

    def cut_repeats(self, batch: pa.RecordBatch) -> ColumnBatch:
        words = split_words(batch["text"])
        repeated_spans = (
            list(self._repeats(batch, words)) if len(self._automaton) else []
        )
        is_removed = coverage_mask(
            len(words), *np.array(repeated_spans, np.int64).reshape(-1, 2).T
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.sizes,
            "spans": mask_to_spans(words, is_removed),
            "text": words.keeping(~is_removed).view(pa.large_string()),
        }

    def _repeats(
        self, batch: pa.RecordBatch, words: Words
    ) -> Iterator[tuple[int, int]]:
        encoded = self._spell(words)
        data = words.data.tobytes()
        bounds = words.bounds
        doc_keys = zip(*(batch[name].to_numpy().tolist() for name in DOC_KEY))
        for doc_key, (doc_start, doc_stop) in zip(
            doc_keys, pairwise(words.offsets.tolist())
        ):
            for match_end, (length, earliest_positions) in self._automaton.iter(
                encoded[doc_start:doc_stop]
            ):
                stop = doc_start + match_end + 1
                earliest = earliest_positions.get(
                    data[bounds[stop - length] : bounds[stop]]
                )
                if earliest is not None and earliest < (
                    *doc_key,
                    match_end + 1 - length,
                ):
                    yield stop - length, stop
