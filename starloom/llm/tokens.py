"""Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence.

Token ids match those of the ``tokenizers`` library for the same vocabulary file. Encoding is many
times faster because each distinct word in a batch slice is encoded only once, and the BPE merges
are delegated to ``tiktoken``.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from starloom.llm.arrays import sizes_to_offsets, concat_ranges
from starloom.llm.corpus import with_doc_keys
from starloom.llm.execution import ColumnBatch, map_slices
from starloom.llm.units import Units, binary_array, split_bytes, replace_invalid_utf8

_ID_TYPE = np.dtype("<u4")
ID_BYTES = _ID_TYPE.itemsize
# Byte-level BPE pre-tokenization pattern; tokens never span two matches. Long whitespace runs are
# matched in chunks because the regex engine's backtracking stack is limited to a million entries.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)
# The ideographic space (U+3000) is the highest whitespace code point.
_WHITESPACE = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
# Larger slices have a lower proportion of distinct words to encode.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of tokens to ids, which also serve as their BPE merge ranks."""

    ranks: dict[bytes, int]
    special_tokens: dict[str, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The file is only needed on the driver. Raises ValueError for unsupported tokenizer types.
        """
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(
                f"{name} is not a byte-level BPE whose ids follow its merges"
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # The file format represents unprintable bytes as code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    @cached_property
    def encoder(self) -> "Encoder":
        """Return the encoder, cached per process so that later tasks on a worker can reuse it."""
        return Encoder(self)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special_tokens": self.special_tokens}


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or not expected.items() <= pre_tokenizer.items()
    ):
        return False
    if any(" " in token["content"] for token in spec["added_tokens"]):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


class Encoder:
    """Batch encoder for byte-level BPE.

    A space before a non-whitespace character always starts a token, unless a special token follows.
    Words delimited by such spaces have the same ids in any context and can be encoded in any order.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.special_tokens,
        )
        special_ranks = {
            token.encode(): rank for token, rank in vocabulary.special_tokens.items()
        }
        ranks = vocabulary.ranks | special_ranks
        self._token_bytes = np.zeros(self._merger.n_vocab, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._opens_word = np.ones(256, bool)
        for text in (*_WHITESPACE, *vocabulary.special_tokens):
            self._opens_word[text.encode()[0]] = False

    def encode(self, texts: pa.Array) -> Units:
        """Encode texts as token ids, treating nulls as empty and invalid UTF-8 as U+FFFD."""
        units = split_bytes(replace_invalid_utf8(texts))
        is_boundary = self._word_starts(units)
        is_boundary[units.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(units.data, boundaries).dictionary_encode()
        ids = split_bytes(
            self._merge(split_bytes(words.dictionary)).take(words.indices)
        )
        offsets = ids.offsets[np.searchsorted(boundaries, units.offsets)] // ID_BYTES
        return Units(ids.data.view(_ID_TYPE), offsets)

    def _word_starts(self, texts: Units) -> np.ndarray:
        """Return a mask of spaces guaranteed to start a token, plus an entry for the end offset."""
        is_start = np.zeros(len(texts) + 1, bool)
        is_start[:-2] = (texts.data[:-1] == ord(" ")) & self._opens_word[texts.data[1:]]
        is_start[texts.offsets - 1] = False
        return is_start

    def _merge(self, words: Units) -> pa.Array:
        """Return each word's token ids, encoding each run of space-separated words in one call."""
        word_ends = words.offsets[1:]
        run_ends = word_ends[~self._word_starts(words)[word_ends]]
        data = words.data.tobytes()
        encoded_runs = [np.empty(0, _ID_TYPE)]
        for start, stop in pairwise([0, *run_ends.tolist()]):
            run = data[start:stop].decode()
            encoded_runs.append(
                self._merger.encode_to_numpy(run, allowed_special="all")
            )
        ids = np.concatenate(encoded_runs, dtype=_ID_TYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return binary_array(ids.view(np.uint8), offsets * ID_BYTES)


def tokenise_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and every piece after the first is full. ``ids``
    contains little-endian unsigned 32-bit integers. Duplicate rows produce duplicate pieces.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenise(batch: pa.RecordBatch) -> ColumnBatch:
        encoded = broadcast_vocab.value.encoder.encode(batch["text"])
        return _split_into_pieces(batch["doc_id"], encoded, capacity, end_id)

    return map_slices(
        with_doc_keys(docs).select("doc_id", "text"),
        tokenise,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        max_bytes=_SLICE_BYTES,
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: Units, capacity: int, end_id: int
) -> ColumnBatch:
    sizes = encoded.sizes + 1
    piece_counts = (sizes - 1) // capacity + 1
    rows = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = sizes[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(stops - capacity, 0)
    data = np.insert(encoded.data, encoded.offsets[1:], end_id).view(np.uint8)
    return {
        "doc_id": doc_ids.take(rows),
        "piece": piece_indices,
        "start": starts,
        "length": stops - starts,
        "ids": binary_array(data, sizes_to_offsets(stops - starts) * ID_BYTES),
    }
