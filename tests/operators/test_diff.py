import pytest

from starloom.operators.diff import count_mismatched_rows, label_changes, row_hash
from tests.support.frames import create_dataframe, collect_sorted_rows
from tests.support.plans import shuffled_columns


def test_labels_rows_from_both_snapshots_using_null_safe_equality():
    before = create_dataframe(
        "key int, value string", [(1, None), (2, "a"), (3, "a"), (4, None)]
    )
    after = create_dataframe(
        "key int, value string", [(1, None), (2, None), (4, "b"), (5, None)]
    )
    assert collect_sorted_rows(label_changes(before, after, ["key"], "action")) == [
        (1, None, "kept"),
        (2, None, "updated"),
        (3, "a", "deleted"),
        (4, "b", "updated"),
        (5, None, "inserted"),
    ]


@pytest.mark.parametrize(
    ("one", "other", "unshared"),
    [
        ([("a", None)], [(None, "a")], 2),
        ([("ab", "c")], [("a", "bc")], 2),
        ([("a", "b")] * 3, [("a", "b")], 2),
        ([], [(None, None)], 1),
    ],
)
def test_counts_mismatches_among_many_matching_rows(one, other, unshared):
    common_rows = [(str(i), None) for i in range(5000)]
    dfs = (
        create_dataframe("name string, city string", common_rows + extra_rows)
        for extra_rows in (one, other)
    )
    assert collect_sorted_rows(count_mismatched_rows(*dfs)) == [(unshared,)]


def test_equal_dataframes_are_compared_without_shuffling_rows():
    rows = [(1, "a"), (1, "a"), (2, None)]
    count_df = count_mismatched_rows(
        *(
            create_dataframe("key int, value string", data)
            for data in (rows, rows[::-1])
        )
    )
    assert not any("value" in columns for columns in shuffled_columns(count_df))
    assert collect_sorted_rows(count_df) == [(0,)]


def test_row_hash_distinguishes_null_positions():
    rows = [(1, None, []), (None, 1, []), (1, 1, [None, 1]), (1, 1, [1, None])]
    df = create_dataframe("one int, other int, list array<int>", rows)
    assert len(set(collect_sorted_rows(df.select(row_hash(df))))) == len(rows)
