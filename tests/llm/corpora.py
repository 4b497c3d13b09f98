"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.support.frames import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "variant",
    "kept",
    "count",
    "anchor",
    "start",
    "length",
    "score",
    "label",
    "shard",
    "fingerprint",
    "row",
    "piece",
    "ids",
    "seed",
    "mentions",
    "held_out",
    "text_sha256",
)
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tré",
    "ver",
    "zön",
    "ia",
    "qua",
    "ñe",
    "bri",
)


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at ``positions`` with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, extreme IDs, long text, a duplicate row and conflicting IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, "12345 !!! \x00 \u00a0\u2003"),
        (9006, "漢字かな交じり文 😀 Привет"),
        (9007, generate_text(9007, 60_000)),
        (9008, "w" * 5_000),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9011, 60)),
        (None, generate_text(9012, 60)),
        (None, generate_text(9010, 60)),
        (None, None),
        (-(1 << 63), generate_text(9013, 60)),
        ((1 << 63) - 1, generate_text(9014, 60)),
    ]


def make_documents(
    rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns named like the operators' internal ones."""
    docs_df = create_dataframe(schema, rows).repartition(3)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in docs_df.columns
    }
    return docs_df.withColumns(extra_columns)


def corpus_order(row: tuple) -> tuple[int, int]:
    """Return a sort key that orders by ascending ID (nulls last), then by signed text hash."""
    doc_id, text = row[:2]
    unsigned_hash = xxh64_intdigest((text or "").encode(), 42)
    return (1 << 63) - 1 if doc_id is None else doc_id, unsigned_hash - (
        unsigned_hash >> 63 << 64
    )
