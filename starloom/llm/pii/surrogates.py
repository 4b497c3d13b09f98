"""Generate format-preserving surrogates, determined by the secret key, entity and attempt number.

A surrogate cannot be traced back to its original value without the key. Retries after a collision
sample from progressively wider ranges, so that even short values get an unused surrogate.
"""

import hashlib
import hmac
import struct
from collections.abc import Sequence
from functools import cache
from ipaddress import IPv6Address
from itertools import count, zip_longest
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import TypeVar
from unicodedata import category

import regex

from starloom.llm.pii.detection import KEY_PREFIX, NUMBER_KINDS, STREET_WORD
from starloom.llm.pii.names import (
    GENDER_OF_NAME,
    GIVEN_NAMES,
    SCRIPTS,
    UNKNOWN,
    detect_script,
)

Item = TypeVar("Item")
_ATTEMPTS_PER_WIDENING = 3
# Password symbols in two classes: URL-safe and not URL-safe.
_PASSWORD_SYMBOLS = "!$*~", "#?@^"
_STREET_PART_RE = regex.compile(rf"(?P<kept>{STREET_WORD})|(?P<house>[0-9]+)|.")


class _HmacRandom:
    """Deterministic pseudorandom generator based on HMAC-SHA256 in counter mode."""

    def __init__(self, key: bytes, *context: object):
        blocks = (
            hmac.digest(key, repr((*context, n)).encode(), hashlib.sha256)
            for n in count()
        )
        self._numbers = (
            number for block in blocks for number in struct.unpack(">8I", block)
        )

    def pick(self, options: Sequence[Item]) -> Item:
        return options[next(self._numbers) % len(options)]


def is_permuted(kind: str, value: str) -> bool:
    """Return whether this is a known given name. These are permuted, so they cannot collide."""
    return kind == "given_name" and value in GENDER_OF_NAME


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a canonical surrogate with the same kind, script, format and (for names) gender."""
    rng = _HmacRandom(key, kind, value, attempt)
    widening = attempt // _ATTEMPTS_PER_WIDENING
    match kind:
        case "given_name" if is_permuted(kind, value):
            return _build_name_permutation(key)[value]
        case "given_name" | "family_name":
            return _generate_name(rng, kind, value, gender or UNKNOWN, widening)
        case "email":
            local_part, domain = value.rsplit("@", 1)
            domain_name, tld = domain.rsplit(".", 1)
            domain_name = _randomize_characters(
                _HmacRandom(key, "domain", domain), domain_name
            )
            return f"{_randomize_characters(rng, local_part + '00' * widening)}@{domain_name}.{tld}"
        case "secret":
            return _generate_secret(rng, value + "0" * widening)
        case "ip":
            return ".".join(
                str(rng.pick(_octet_range(octet, widening)))
                for octet in value.split(".")
            )
        case "ipv6":
            prefix, *rest = value.split(":")
            return ":".join(
                [
                    prefix,
                    *(
                        f"{rng.pick(_hextet_range(hextet, widening)):04x}"
                        for hextet in rest
                    ),
                ]
            )
        case "street":
            return _generate_street_address(rng, value, widening)
        case "card":
            return _generate_card_number(rng, value)
        case "iban":
            account = _generate_secret(rng, value[4:], hexadecimal=False)
            number = int(
                "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
            )
            return f"{value[:2]}{98 - number % 97:02}{account}"
        case _:
            country_code = value[:3] if value.startswith("+") else ""
            return (
                country_code
                + rng.pick("23456789")
                + _randomize_characters(rng, value[len(country_code) + 1 :])
            )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply a mention's separators or capitalization to a canonical surrogate."""
    if kind in NUMBER_KINDS:
        chars = [char for char in surrogate if char.isalnum()]
        reversed_chars = [
            chars.pop() if old.isalnum() and chars else old for old in reversed(mention)
        ]
        return "".join(reversed(reversed_chars))
    if kind in ("secret", "ip"):
        return surrogate
    if kind == "ipv6":
        unpadded = ":".join(f"{int(hextet, 16):x}" for hextet in surrogate.split(":"))
        shortened = IPv6Address(surrogate).compressed if "::" in mention else unpadded
        address = surrogate if len(mention) == len(surrogate) else shortened
        return address.upper() if mention.isupper() else address
    if kind == "street":
        word_pairs = zip(mention.split(" "), surrogate.split(" "))
        return " ".join(
            new.capitalize() if old[0].isupper() else new for old, new in word_pairs
        )
    if mention.isupper():
        return surrogate.upper()
    if kind == "email":
        char_pairs = zip_longest(mention, surrogate, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)
    return surrogate.capitalize()


def luhn_checksum(number: str) -> int:
    """Return the Luhn checksum, which is zero if the check digit is valid."""
    values = [int(digit) << (index % 2) for index, digit in enumerate(reversed(number))]
    return sum(value // 10 + value % 10 for value in values) % 10


@cache
def _build_name_permutation(key: bytes) -> dict[str, str]:
    """Map each known given name to the next name of the same script and gender in HMAC order."""
    permutation = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), hashlib.sha256)
        )
        permutation.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return permutation


def _generate_name(
    rng: _HmacRandom, kind: str, value: str, gender: str, widening: int
) -> str:
    script = SCRIPTS.get(detect_script(value))
    if script is None:
        return _randomize_characters(rng, value + value[-1] * widening)
    if kind == "given_name":
        ending = script.given_endings[gender]
    else:
        suffixes = [
            endings[0]
            for endings in script.family_endings.values()
            if value.endswith(endings)
        ]
        ending = rng.pick(script.consonants) + "".join(suffixes[:1])
    syllable_pattern = (script.consonants, script.vowels) * (2 + widening)
    while True:
        if (
            name := "".join(map(rng.pick, syllable_pattern)) + ending
        ) not in GENDER_OF_NAME:
            return name


def _randomize_characters(rng: _HmacRandom, text: str) -> str:
    return "".join(rng.pick(_get_character_class(character)) for character in text)


@cache
def _get_character_class(character: str) -> str:
    """Return the possible replacements for a character.

    Digits map to digits, letters to letters of the same script, and vowels to vowels.
    """
    if character in digits:
        return digits
    if not character.isalnum():
        return character
    if script := SCRIPTS.get(detect_script(character)):
        return script.vowels if character in script.vowels else script.consonants
    block_start = ord(character) & ~0x1F
    block_chars = map(chr, range(block_start, block_start + 0x20))
    return "".join(
        other for other in block_chars if category(other) == category(character)
    )


def _generate_secret(rng: _HmacRandom, value: str, hexadecimal: bool = True) -> str:
    """Randomize a secret, preserving its service prefix, character classes and hex format."""
    prefix = regex.match(f"{KEY_PREFIX}|", value)[0]
    body = value.removeprefix(prefix)
    n_letters = 6 if hexadecimal and set(body) <= set(hexdigits) else 26
    classes = (
        digits,
        ascii_lowercase[:n_letters],
        ascii_uppercase[:n_letters],
        *_PASSWORD_SYMBOLS,
    )
    options = (
        next((chars for chars in classes if char in chars), _get_character_class(char))
        for char in body
    )
    return prefix + "".join(map(rng.pick, options))


def _octet_range(octet: str, widening: int) -> range:
    """Return octet values with the same digit count, or all values after repeated collisions."""
    return (
        range(256)
        if widening
        else range(10 ** (len(octet) - 1), min(10 ** len(octet), 255))
    )


def _hextet_range(hextet: str, widening: int) -> range:
    """Return hextet values with the same digit count, or all values after repeated collisions.

    Zero stays zero until the range is widened, so the address compresses like the original.
    """
    limit = 16 ** len(hextet.lstrip("0"))
    return range(1 << 16) if widening else range(limit // 16, limit)


def _generate_street_address(rng: _HmacRandom, value: str, widening: int) -> str:
    """Randomize the street name and house number, preserving the street type."""

    def replace_part(part: regex.Match) -> str:
        if part["house"]:
            return rng.pick(digits[1:]) + _randomize_characters(
                rng, part["house"][1:] + "0" * widening
            )
        return part["kept"] or _randomize_characters(rng, part[0])

    return _STREET_PART_RE.sub(replace_part, value)


def _generate_card_number(rng: _HmacRandom, value: str) -> str:
    """Generate a card number with the same network digit and Luhn validity as the original."""
    body = value[0] + _randomize_characters(rng, value[1:-1])
    return f"{body}{(luhn_checksum(value) - luhn_checksum(body + '0')) % 10}"
