"""Text standardisation. Trimming removes spaces only; nulls are preserved unless noted."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks containing accented Latin, Greek and Cyrillic letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x1F00))
# ASCII transliterations for letters that have no Unicode decomposition.
_ASCII_LETTER_MAP = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "ħ": "h", "ı": "i"}
_ASCII_DIGRAPH_MAP = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def trim_title(text: Column | str) -> Column:
    """Trim and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def trim_upper(text: Column | str) -> Column:
    """Trim and convert to uppercase."""
    return F.upper(F.trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim and convert to lowercase."""
    return F.lower(F.trim(text))


def blank_to_null(text: Column) -> Column:
    """Return null for strings that are empty or contain only Unicode whitespace."""
    return F.when(text.rlike(r"(?U)\S"), text)


def whitelist(value: Column, allowed: Sequence[str], default: str) -> Column:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    return F.when(value.isin(*allowed), value).otherwise(default)


def normalized_words(text: Column | str) -> Column:
    """Tokenise text into an array of lowercase words, stripping accents, apostrophes and symbols."""
    normalized = F.translate(F.lower(text), *_build_accent_translation())
    for letter, digraph in _ASCII_DIGRAPH_MAP.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(digraph))
    stripped = F.regexp_replace(normalized, r"[\p{M}'’]", "")
    return F.regexp_extract_all(stripped, F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_accent_translation() -> tuple[str, str]:
    letters = (chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    } | _ASCII_LETTER_MAP
    accented = [
        letter
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    ]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)
