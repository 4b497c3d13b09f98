import random
from itertools import combinations

import pytest

from starloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import (
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    values,
)


def make_benchmark(*texts):
    return create_dataframe("item_id bigint, text string", list(enumerate(texts)))


def overlaps(text, item):
    """Return whether at least 11 of 13 consecutive words match in any alignment."""
    words = text.split()
    item_words = dict(enumerate(item.split()))
    for shift in range(-len(words), len(item_words)):
        matches = [word == item_words.get(i + shift) for i, word in enumerate(words)]
        if any(sum(matches[i : i + 13]) >= 11 for i in range(len(words))):
            return True
    return False


def test_matching_tolerates_any_two_word_substitutions_but_never_three():
    item = " ".join(f"word{i}" for i in range(13))
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(n, 9)} {replace_words(item, *positions)} end")
        for n, positions in enumerate(edits)
    ]
    flags = collect_sorted_rows(
        flag_contaminated(make_documents(rows), make_benchmark(item)),
        "doc_id",
        "contaminated",
    )
    assert flags == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(edits)
    ]


def test_decontamination_matches_brute_force_on_two_word_vocabulary():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(8, 20))) for _ in range(203)]
    items = texts[:3]
    rows = list(enumerate(texts[3:]))
    clean_ids = [
        doc_id
        for doc_id, text in rows
        if not any(overlaps(text, item) for item in items)
    ]
    assert (
        values(
            drop_contaminated(make_documents(rows), make_benchmark(*items)), "doc_id"
        )
        == clean_ids
    )
    assert 20 < len(clean_ids) < 180


def test_locates_longest_overlap_ignoring_case_and_punctuation():
    short_item = generate_text(101, 15)
    long_item = generate_text(102, 40)
    perturbed_item = "“, ".join(replace_words(long_item, 20).upper().split())
    contaminated = [
        (1, f"{generate_text(1, 30_000)} {perturbed_item}. {short_item}"),
        (None, short_item),
        (None, short_item),
    ]
    items = make_benchmark(
        short_item, long_item, long_item, None, "", "too short to tell"
    )
    flags = flag_contaminated(
        make_documents(
            [*contaminated, (2, "too short to tell"), *make_edge_case_rows()]
        ),
        items,
    )
    expected = [(1, True, 2, 1, 30_000, 40), *[(None, True, 1, 0, 0, 15)] * 2]
    expected += [
        (doc_id, False, 0, None, None, 0)
        for doc_id, _ in [(2, ""), *make_edge_case_rows()]
    ]
    assert collect_sorted_rows(flags) == sort_rows(expected)


def test_empty_benchmark_or_corpus_flags_nothing():
    docs = make_documents([(1, generate_text(1, 30)), (2, None)])
    clean_df = drop_contaminated(docs, make_benchmark())
    assert (clean_df.dtypes, values(clean_df, "doc_id")) == (docs.dtypes, [1, 2])
    assert (
        flag_contaminated(
            make_documents([]), make_benchmark(generate_text(1, 30))
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("11111111",))
