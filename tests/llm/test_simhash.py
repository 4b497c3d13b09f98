import random

import pytest

from starloom.llm import gray_index
from starloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus_order,
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_dataframe, sort_rows, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def generate_random_walks(num_walks, num_steps):
    """Generate fingerprint chains with steps above and below the Hamming distance threshold."""
    rng, fingerprints = random.Random(0), set()
    for value in [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(num_walks))]:
        for _ in range(num_steps):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return fingerprints


def collect_hamming_links(fingerprints, max_distance, page_size):
    df = create_dataframe("fingerprint bigint", [(value,) for value in fingerprints])
    return collect_sorted_rows(
        gray_index.find_hamming_links(df, max_distance, page_size)
    )


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(4, 1024), (4, 5), (2, 64), (0, 64)]
)
def test_index_components_match_brute_force(max_distance, page_size):
    fingerprints = generate_random_walks(60, 20)
    actual = brute_force.connected_components(
        fingerprints, collect_hamming_links(fingerprints, max_distance, page_size)
    )
    assert actual == brute_force.hamming_components(fingerprints, max_distance)


def test_index_components_match_brute_force_with_large_corpus_trees(monkeypatch):
    trees = gray_index._trees(page_count=3e7, max_distance=4)
    monkeypatch.setattr(gray_index, "_trees", lambda *_: trees)
    fingerprints = generate_random_walks(20, 20)
    actual = brute_force.connected_components(
        fingerprints, collect_hamming_links(fingerprints, 4, 64)
    )
    assert len(trees) == 35
    assert actual == brute_force.hamming_components(fingerprints, 4)


def test_link_count_is_linear_for_dense_cluster():
    fingerprints = {1 << high | 1 << low for high in range(60) for low in range(high)}
    assert len(collect_hamming_links(fingerprints, 4, 256)) == len(fingerprints) - 1


def test_near_duplicate_groups_match_brute_force():
    original = generate_text(1, 900)
    texts = [
        original.upper(),
        "Two words",
        "two\twORDS",
        "one two three four five",
        "É",
        "é",
    ]
    rows = [
        *enumerate([*texts, *(replace_words(original, i) for i in range(0, 900, 30))]),
        *make_edge_case_rows(),
    ]
    fingerprints = {
        row: to_signed_int64(brute_force.simhash(row[1])) for row in set(rows)
    }
    roots = brute_force.hamming_components(set(fingerprints.values()), 4)
    canonical_rows = {
        roots[fingerprints[row]]: row
        for row in sorted(rows, key=corpus_order, reverse=True)
    }
    expected = [
        (row[0], fingerprints[row], canonical_row[0], row == canonical_row)
        for row in rows
        for canonical_row in [canonical_rows[roots[fingerprints[row]]]]
    ]
    groups = group_near_duplicates(make_documents(rows))
    assert collect_sorted_rows(
        groups, "doc_id", "fingerprint", "component_id", "kept"
    ) == sort_rows(expected)
    assert len(canonical_rows) < len(set(fingerprints.values()))


def test_dedup_keeps_one_row_per_group_and_preserves_columns():
    original = generate_text(1, 2000)
    rows = [
        (5, original),
        (3, replace_words(original, 7)),
        (3, replace_words(original, 7)),
        (8, generate_text(2, 50)),
    ]
    docs = make_documents([*rows, (None, generate_text(3, 50)), (1, None), (2, " ")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 8)
    ]


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(make_documents([])).collect() == []
