import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.phrase_dedup import remove_repeated_phrases
from starloom.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import sort_rows


def make_repetitive_rows():
    passage = generate_text(1, 70)
    original = generate_text(2, 300)
    periodic_texts = [
        "a" * 101,
        "ab" * 400,
        "na " * 21,
        "la di da " * 90,
        f"{generate_text(3, 9)} " * 12,
    ]
    texts = [
        original,
        original,
        replace_words(original, 40, 41, 170),
        original.replace(" ", " \n"),
        f"{generate_text(4, 30)} twice {generate_text(4, 30)}",
        *periodic_texts,
        *(
            f"{generate_text(seed, 25)} {passage} {generate_text(-seed, 25)}"
            for seed in range(10, 50)
        ),
    ]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    return [*zip(doc_ids, texts), *make_edge_case_rows()]


def make_two_letter_rows():
    rng = random.Random(1)
    return [
        (doc_id, "".join(rng.choices("ab ", k=rng.randrange(200))))
        for doc_id in range(60)
    ]


def collect_results(df):
    return sort_rows(
        (doc_id, size, [tuple(span) for span in spans], remaining)
        for doc_id, size, spans, remaining in df.collect()
    )


def expected_bytes(rows, window):
    deduped_rows = brute_force.remove_duplicate_spans(rows, brute_force.utf8, window)
    return sort_rows((*fields, bytes(remaining)) for *fields, remaining in deduped_rows)


def expected_words(rows, window):
    deduped_rows = brute_force.remove_duplicate_spans(rows, brute_force.words, window)
    return sort_rows(
        (*fields, " ".join(remaining)) for *fields, remaining in deduped_rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab" * 9, b"\xff" * 20])),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_given_depth(parts, depth):
    text = b"".join(parts)
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("bucket_fragments", [1000, 2])
def test_byte_dedup_matches_brute_force_across_bucket_sizes(bucket_fragments):
    rows = make_repetitive_rows()
    result = remove_repeated_bytes(
        make_documents(rows), bucket_fragments=bucket_fragments
    )
    assert collect_results(result) == expected_bytes(rows, 100)


@pytest.mark.parametrize("window", [1, 9])
def test_byte_dedup_matches_brute_force_for_short_windows(window):
    rows = make_two_letter_rows()
    result = remove_repeated_bytes(make_documents(rows), window, bucket_fragments=20)
    assert collect_results(result) == expected_bytes(rows, window)


def test_byte_dedup_ignores_short_matches_and_matches_spanning_documents():
    shared = generate_text(5, 60).encode("ascii", "ignore").decode()[:100]
    rows = [
        (1, shared),
        (2, shared[:99]),
        (3, shared[:50]),
        (4, shared[50:]),
        (5, f"<{shared}>"),
    ]
    deduped_texts = [
        row[-1].decode()
        for row in collect_results(remove_repeated_bytes(make_documents(rows)))
    ]
    assert deduped_texts == [shared, shared[:99], shared[:50], shared[50:], "<>"]


@pytest.mark.parametrize("shard_bytes", [2 << 20, 3000])
def test_phrase_dedup_matches_brute_force_across_shard_sizes(shard_bytes):
    rows = make_repetitive_rows()
    result = remove_repeated_phrases(make_documents(rows), shard_bytes=shard_bytes)
    assert collect_results(result) == expected_words(rows, 20)


@pytest.mark.parametrize("window", [1, 3])
def test_phrase_dedup_matches_brute_force_for_short_windows(window):
    rows = make_two_letter_rows()
    result = remove_repeated_phrases(make_documents(rows), window, shard_bytes=500)
    assert collect_results(result) == expected_words(rows, window)


def test_phrase_dedup_removes_every_repeat_in_single_window_documents():
    originals = [generate_text(seed, 40) for seed in range(30)]
    windows = [" ".join(text.split()[10:30]) for text in originals]
    rows = list(enumerate([*originals, *windows, *windows]))
    deduped_texts = [
        text
        for *_, text in collect_results(remove_repeated_phrases(make_documents(rows)))
    ]
    assert deduped_texts == originals + [""] * 60


def test_phrase_dedup_distinguishes_words_with_colliding_polynomial_hashes():
    word_a, word_b = (
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    )
    rows = [
        (doc_id, f"{word} {generate_text(1, 19)}")
        for doc_id, word in enumerate([word_a, word_b, word_b])
    ]
    assert collect_results(
        remove_repeated_phrases(make_documents(rows))
    ) == expected_words(rows, 20)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_input_returns_no_rows(operator):
    assert operator(make_documents([])).collect() == []


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_rejects_zero_window_size(operator):
    with pytest.raises(ValueError, match="window"):
        operator(make_documents([]), 0)
