"""Common given names and titles by script and gender, plus data for generating surrogate names."""

from typing import NamedTuple

import regex

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


class Script(NamedTuple):
    """A script's letters for generating syllables and its gender-specific name suffixes."""

    consonants: str
    vowels: str
    given_endings: dict[str, str]
    family_endings: dict[str, tuple[str, ...]]


SCRIPTS = {
    "Latin": Script(
        "bcdfghklmnprstvz", "aeiou", {FEMALE: "na", MALE: "rd", UNKNOWN: "n"}, {}
    ),
    "Cyrillic": Script(
        "бвгдзклмнпрстфш",
        "аеиоу",
        {FEMALE: "на", MALE: "слав", UNKNOWN: "ша"},
        {FEMALE: ("ова", "ева", "ина", "ая"), MALE: ("ов", "ев", "ин", "ий")},
    ),
    "Greek": Script(
        "βγδζκλμνπρτφχ",
        "αεηιο",
        {FEMALE: "να", MALE: "λος", UNKNOWN: "ς"},
        {FEMALE: ("ου", "η", "α"), MALE: ("ος", "ης", "ας")},
    ),
}

# Common given names among English, German, French, Spanish, Russian and Greek speakers.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "alice anna barbara camille carmen catherine claire claudia elena elizabeth emily emma "
        "hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucía margaret "
        "maria maría marie mary monika nathalie olivia patricia sabine sarah sophie susan ursula"
    ).split(),
    ("Latin", MALE): (
        "alexander andrew antonio bob carlos charles daniel david françois george hans jacques "
        "james javier john josé joseph juan jürgen klaus luis manuel matthew michael miguel "
        "nicolas paul peter philippe pierre richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        "Cyrillic",
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил пётр сергей".split(),
    ("Greek", FEMALE): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    ("Greek", MALE): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}
GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Titles (honorifics) in the same languages.
GENDER_OF_TITLE = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr господин κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

_SCRIPT_RE = regex.compile("|".join(rf"(?P<{name}>\p{{{name}}})" for name in SCRIPTS))


def detect_script(word: str) -> str | None:
    """Return the script of the word's first character, or ``None`` if it is not in ``SCRIPTS``."""
    match = _SCRIPT_RE.match(word)
    return match and match.lastgroup
