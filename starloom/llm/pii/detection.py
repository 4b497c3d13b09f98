"""Detect PII in a text: addresses, identifying numbers, secrets and person names.

A name is recognised after a title, or as a known given name followed by a capitalised word. Its
parts are then also recognised wherever they appear on their own in the same text.
"""

from collections.abc import Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from starloom.llm.pii.names import GENDER_OF_NAME, GENDER_OF_TITLE

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
# Prefixes of global, unique local and link-local IPv6 addresses.
_IPV6_START = r"(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)[\x22']? *[:=] *"
# Punctuation such as "." or "!" is part of an unquoted secret only between its other characters.
_UNQUOTED_SECRET = (
    r"(?=(?:[.!#$%*?@^~]*+[\w+/=-]){8})[\w+/=-]++(?:[.!#$%*?@^~]++[\w+/=-]++)*+"
)
# Access key prefixes of widely used services.
KEY_PREFIX = r"AKIA|gh[pousr]_|sk-|xox[bp]-"
_NUMBER_START = r"(?<!\w|[0-9][.,-])"
_NUMBER_END = r"(?!\w|[.,-][0-9])"
_NAME_PART = r"(?:O'|Ma?c)?\p{Lu}[\p{Ll}\p{M}]++\b"

# Street types in English, French, Spanish and German, and the particles used in street names.
_ENGLISH_STREET = "Street|Road|Avenue|Lane|Drive|Boulevard"
_FRENCH_STREET = "[Rr]ue|[Aa]venue|[Bb]oulevard"
_SPANISH_STREET = "Calle|Avenida|Paseo|Plaza"
_GERMAN_STREET = "straße|strasse|gasse|allee"
_PARTICLE = "de|del|des|du|la|los"
STREET_WORD = (
    rf"(?i:\b(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_PARTICLE})"
    rf"|{_GERMAN_STREET})\b"
)
_STREET_NAME = rf"(?:(?: (?:{_PARTICLE})){{0,2}} {_NAME_PART}){{1,3}}"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}"

# If two patterns match at the same position, the one listed first takes precedence.
_STRUCTURED_PII_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[\w-]++\.)+\p{L}{2,}",
    "secret": rf"{_SECRET_LABEL}(?:[\x22']\K[^\s\x22']{{8,}}+(?=[\x22'])|[\x22']?\K{_UNQUOTED_SECRET})"
    rf"|\b(?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}}|\bBearer \K(?=\S{{16}}){_UNQUOTED_SECRET}"
    r"|://[^\s/?#:@]*+:\K[^\s/?#@\x22',]++(?=@)",
    "iban": r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
    "ipv6": rf"\b(?={_IPV6_START}[0:]*+[1-9A-Fa-f])(?<!\b{_HEXTET}::?)"
    rf"(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?:{_HEXTET}::?){{7}}{_HEXTET})(?:{_HEXTET}:)++"
    rf"(?:(?::{_HEXTET})++|:))(?!\w|:[\w:]|\.[0-9])",
    "ip": rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.[0-9])",
    "card": rf"{_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
    rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_NUMBER_END}",
    "ssn": rf"{_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
    "phone": rf"{_NUMBER_START}(?:(?:\+1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}"
    rf"[ .-][0-9]{{4}}|\+[0-9](?:[ ().-]{{0,2}}[0-9]){{7,14}}){_NUMBER_END}",
    "street": rf"{_NUMBER_START}(?:{_HOUSE_NUMBER}(?:{_STREET_NAME} (?:{_ENGLISH_STREET})\b"
    rf"|,? (?:{_FRENCH_STREET}){_STREET_NAME})|(?:(?:{_SPANISH_STREET}){_STREET_NAME},?"
    rf"|{_NAME_PART}(?<={_GERMAN_STREET})) {_HOUSE_NUMBER}{_NUMBER_END}(?! [0-9]{{3,4}}\b|:\w))",
}
_STRUCTURED_PII_RE = regex.compile(
    "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in _STRUCTURED_PII_PATTERNS.items()
    )
)
# No pattern spans lines and each requires one of these markers, so other lines can be skipped.
_STRUCTURED_PII_PREFILTER_RE = regex.compile(f"[0-9@:=]|{KEY_PREFIX}|Bearer ")

_TITLES = "|".join(GENDER_OF_TITLE)
_KNOWN_GIVEN_NAMES = "|".join(name.capitalize() for name in GENDER_OF_NAME)
_PERSON_RE = regex.compile(
    rf"\b(?:(?P<title>{_TITLES})\.? (?:(?:{_TITLES})\.? )*+(?:(?P<given>{_NAME_PART}) )?"
    rf"|(?P<given>{_KNOWN_GIVEN_NAMES}) )(?:\p{{Lu}}\. |(?P<given>{_KNOWN_GIVEN_NAMES}) ){{0,2}}"
    rf"(?P<family>{_NAME_PART})(?:-(?P<family>{_NAME_PART}))?"
)
_CAPITALISED_WORD_RE = regex.compile(rf"\b(?:{_NAME_PART}|\p{{Lu}}++\b)")
# Matches every text that has a mention. It runs in linear time and lets most texts skip detection.
_PREFILTER_PATTERN = (
    rf"[0-9@]|{_SECRET_LABEL}|{KEY_PREFIX}|Bearer |{_IPV6_START}"
    rf"|(?:{_TITLES})\.? \p{{Lu}}|(?:{_KNOWN_GIVEN_NAMES}) \p{{Lu}}"
)

NUMBER_KINDS = ("iban", "card", "ssn", "phone")


class Mention(NamedTuple):
    """A character span containing PII. Mentions of the same entity share ``kind`` and ``value``.

    ``gender`` is inferred from the title that precedes a given name.
    """

    start: int
    stop: int
    kind: str
    value: str
    gender: str | None = None


def may_have_mentions(texts: pa.Array) -> pa.Array:
    """Return a mask that is false only for texts in which ``find_mentions`` would find nothing."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    structured_mentions = [
        Mention(
            *match.span(), match.lastgroup, _canonicalize(match.lastgroup, match[0])
        )
        for match in _find_structured_pii(text)
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        [*structured_mentions, *_names(text)], key=lambda m: (m.start, -m.stop)
    ):
        if not mentions or mentions[-1].stop <= mention.start:
            mentions.append(mention)
    return mentions


def _find_structured_pii(text: str) -> Iterator[regex.Match]:
    start = 0
    for line in text.split("\n"):
        if _STRUCTURED_PII_PREFILTER_RE.search(line):
            yield from _STRUCTURED_PII_RE.finditer(text, start, start + len(line))
        start += len(line) + 1


def _canonicalize(kind: str, raw_value: str) -> str:
    """Return a value's canonical form, stripping separators and the +1 country code from numbers."""
    if kind in ("email", "street"):
        return raw_value.lower()
    if kind == "ipv6":
        return IPv6Address(raw_value).exploded
    if kind not in NUMBER_KINDS:
        return raw_value
    return regex.sub(r"^\+1|[^\w+]", "", raw_value)


def _names(text: str) -> Iterator[Mention]:
    name_parts = {}
    for person in _PERSON_RE.finditer(text):
        for name in person.captures("given"):
            name_parts.setdefault(
                name.lower(), ("given_name", GENDER_OF_TITLE.get(person["title"]))
            )
        for name in person.captures("family"):
            kind = "given_name" if name.lower() in GENDER_OF_NAME else "family_name"
            name_parts.setdefault(name.lower(), (kind, None))
    for word in _CAPITALISED_WORD_RE.finditer(text) if name_parts else ():
        if (value := word[0].lower()) in name_parts:
            kind, gender = name_parts[value]
            yield Mention(*word.span(), kind, value, gender)
