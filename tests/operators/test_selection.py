import pytest

from starloom.operators.selection import Selection
from starloom.settings import BROADCAST_KEYS
from tests.support.frames import create_dataframe, values
from tests.support.sessions import settings


def keys(key_values):
    return create_dataframe("key bigint", [(key,) for key in key_values])


@pytest.mark.parametrize(
    ("one", "other"), [([1, 2], [8]), ([], [3]), ([3], []), ([None], [0, 5])]
)
def test_union_selects_keys_from_either_selection(one, other):
    combined = Selection.pinned(keys(one)).union(Selection.pinned(keys(other)))
    df = keys(range(10))
    expected_keys = {*one, *other} - {None}
    assert values(combined.pick(df, "key"), "key") == sorted(expected_keys)
    assert values(combined.spare(df, "key"), "key") == sorted(
        set(range(10)) - expected_keys
    )


@pytest.mark.parametrize(("step", "is_broadcast"), [(1, True), (1000, False)])
def test_large_key_set_is_broadcast_only_when_dense(spark, step, is_broadcast):
    key_values = [-(2**63), *range(-100 * step, 101 * step, step), 2**63 - 1]
    selection = Selection.pinned(keys([None, *key_values[::2] * 2]))
    df = keys([None, *key_values])
    with settings(spark, {BROADCAST_KEYS: "10"}):
        assert selection.is_broadcast("key") == is_broadcast
        assert values(selection.pick(df, "key"), "key") == key_values[::2]
        assert values(selection.spare(df, "key"), "key") == [None, *key_values[1::2]]
