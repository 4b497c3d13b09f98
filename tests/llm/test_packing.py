import math
import os
import struct
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.packing import assemble_sequences, pack_pieces
from starloom.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from starloom.llm.tokens import Vocabulary, tokenise_into_pieces
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support.frames import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    values,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "a",
    "Zö",
    "'s",
    "12",
    "<",
    "!?",
]
EDGE_CASE_FRAGMENTS += [
    "😀",
    "字",
    "\x00",
    "\u00ad",
    "\u2028",
    "\u3000",
    "<|endoftext|>",
]
PIECE_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 9))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(vocabulary, texts):
    token_ids = vocabulary.encoder.encode(texts)
    return [
        token_ids.data[start:stop].tolist()
        for start, stop in pairwise(token_ids.offsets)
    ]


def pack_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_token_ids_match_tokenizers_library(vocabulary, ids_of, texts):
    assert encode_to_lists(vocabulary, pa.array(texts, pa.string())) == list(
        map(ids_of, texts)
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(vocabulary, ids_of):
    # The first text is intentionally invalid UTF-8.
    texts = pa.array([b"bro\xffken \xe2", b"whole"]).view(pa.string())
    assert encode_to_lists(vocabulary, texts) == [
        ids_of("bro\ufffdken \ufffd"),
        ids_of("whole"),
    ]


def test_tokenises_long_whitespace_runs(vocabulary, ids_of):
    texts = [
        " " * 1_100_000 + "end",
        *("\n" * count + "end" for count in range(255, 261)),
    ]
    pieces = tokenise_into_pieces(
        make_documents(list(enumerate(texts))), vocabulary, capacity=1 << 21
    )
    ids_by_doc = dict(pieces.select("doc_id", "ids").collect())
    assert all(
        ids_by_doc[doc_id] == pack_ids([*ids_of(text), 0])
        for doc_id, text in enumerate(texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


@settings(deadline=None, database=None)
@given(PIECE_COUNTS)
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    patterns = plan_sequences(counts, 40)
    assert (
        sum((Counter(lengths * repeats) for lengths, repeats in patterns), Counter())
        == counts
    )
    assert all(sum(lengths) <= 40 for lengths, _ in patterns)


@settings(deadline=None, database=None)
@given(PIECE_COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if best_load := max((load for load in loads if load + length <= 40), default=0):
            loads.remove(best_load)
        loads.append(best_load + length)
    planned_loads = [
        sum(lengths)
        for lengths, repeats in pack_best_fit_decreasing(counts, 40)
        for _ in range(repeats)
    ]
    assert sorted(planned_loads) == sorted(loads)


def test_exact_complement_packing_uses_fewer_sequences_than_best_fit_at_scale():
    counts = {
        length: count * 10**9 for length, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert sum(repeats for _, repeats in plan_sequences(counts, 100)) == 9 * 10**9
    assert (
        sum(repeats for _, repeats in pack_best_fit_decreasing(counts, 100))
        == 11 * 10**9
    )


def test_documents_round_trip_through_packed_sequences(vocabulary, ids_of):
    rows = [(n, generate_text(n, n)) for n in range(90)] + [
        (90, " a" * 127),
        (91, " a" * 128),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*ids_of(text), 0]
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -128))):
            start = max(stop - 128, 0)
            expected.append(
                (doc_id, piece, start, stop - start, pack_ids(token_ids[start:stop]))
            )

    packed_df = pack_pieces(
        tokenise_into_pieces(make_documents(rows), vocabulary, 128), 128
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual, layouts = [], defaultdict(list)
    for *piece, length, _, sequence_id, offset in collect_sorted_rows(packed_df):
        actual.append(
            (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        )
        layouts[sequence_id].append((offset, length))
    assert sort_rows(actual) == sort_rows(expected)
    for layout in layouts.values():
        offsets, lengths = zip(*sorted(layout))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 128
    assert len(sequences) <= math.ceil(sum(piece[3] for piece in expected) / 128) + 3


def test_packing_handles_length_skew_and_column_name_collisions(spark):
    colliding_columns = dict.fromkeys(
        ["row", "rank", "lane", "slots", "offset"], F.lit("extra")
    )
    pieces = spark.range(3000).withColumns({"length": F.lit(5), **colliding_columns})
    assignments = collect_sorted_rows(
        pack_pieces(pieces, 15), "sequence_id", "offset", "rank"
    )
    assert assignments == [
        (sequence_id, offset, "extra")
        for sequence_id in range(1000)
        for offset in (0, 5, 10)
    ]


def test_empty_input_produces_no_sequences(vocabulary):
    assert (
        values(
            pack_pieces(tokenise_into_pieces(make_documents([]), vocabulary)), "offset"
        )
        == []
    )


def test_rejects_invalid_piece_lengths():
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_dataframe("length bigint", [(None,), (0,), (5,), (11,)]), 10)
