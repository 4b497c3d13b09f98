"""Tokenise a batch of texts into flat byte or word arrays for vectorised NumPy processing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import sizes_to_offsets, concat_ranges, hash_spans

# Space, and the control characters from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
_SPACE = ord(" ")
_IS_WORD_BYTE = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Matches a character from a script written without spaces, or punctuation outside ASCII and the
# accented Latin blocks. In UTF-8, all of these have a leading byte of 0xC2 or above 0xCC.
_TERM_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\x{c0}-\x{33f}\pL\pN\pM]"
)


@dataclass(frozen=True)
class Units:
    """A batch of texts with bytes as units. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return int(self.offsets[-1])

    @property
    def sizes(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each unit in ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    @property
    def symbols(self) -> np.ndarray:
        """An unsigned integer id for each unit; identical units share an id."""
        return self.data

    def byte_positions(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to their starting byte offsets in ``data``."""
        return positions

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each ``[start, stop)`` range of units."""
        byte_starts = self.byte_positions(starts)
        sizes = self.byte_positions(stops) - byte_starts
        return binary_array(
            self.data[concat_ranges(byte_starts, sizes)], sizes_to_offsets(sizes)
        )

    def keeping(self, mask: np.ndarray) -> pa.Array:
        """Return each text's bytes, filtered to the units selected by ``mask``."""
        return binary_array(self.data[mask], sizes_to_offsets(mask)[self.offsets])


@dataclass(frozen=True)
class Words(Units):
    """Word units, each followed by one space in ``data``; ``bounds`` holds their start offsets."""

    bounds: np.ndarray

    @cached_property
    def symbols(self) -> np.ndarray:
        return hash_spans(self.data, self.bounds[:-1], self.bounds[1:])

    def byte_positions(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds[positions]

    def keeping(self, mask: np.ndarray) -> pa.Array:
        """Return each text's words selected by ``mask``, joined by single spaces."""
        byte_units = Units(self.data, self.bounds[self.offsets])
        return pc.binary_slice(
            byte_units.keeping(np.repeat(mask, np.diff(self.bounds))), 0, -1
        )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_bytes(texts: pa.Array) -> Units:
    """Split texts into UTF-8 bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Units(data, offsets - offsets[0])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising the words."""
    return _split_by_byte_mask(split_bytes(texts), _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, one per character for Chinese and Japanese."""
    lowercased = pc.utf8_lower(replace_invalid_utf8(texts))
    units = split_bytes(lowercased)
    if np.any((units.data == 0xC2) | (units.data > 0xCC)):
        units = split_bytes(
            pc.replace_substring_regex(lowercased, _TERM_BOUNDARY_PATTERN, r" \1 ")
        )
    return _split_by_byte_mask(units, _IS_TERM_BYTE)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(decode_texts(texts))
    return texts


def _split_by_byte_mask(texts: Units, is_token_byte: np.ndarray) -> Words:
    data = np.insert(texts.data, texts.offsets[1:], _SPACE)
    in_token = is_token_byte.take(data)
    is_token_end = ~in_token & np.roll(in_token, 1)
    offsets = np.searchsorted(
        np.flatnonzero(is_token_end), texts.offsets + np.arange(len(texts.offsets))
    )
    data = np.where(in_token, data, _SPACE)[in_token | is_token_end]
    return Words(
        data, offsets, np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    )
