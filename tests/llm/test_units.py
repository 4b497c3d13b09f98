import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.fragments import Windowing
from starloom.llm.units import split_bytes, split_terms, split_words
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("ab\u00e9 \t\x0b\x1c\u00a0", max_size=60), min_size=1
)


def join_words(words):
    return [
        text.decode() for text in words.keeping(np.ones(len(words), bool)).to_pylist()
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts]).slice(1))
    assert join_words(words) == [" ".join(brute_force.words(text)) for text in texts]


def test_split_terms_lowercases_strips_punctuation_and_handles_invalid_utf8():
    # The second text is intentionally invalid UTF-8.
    texts = pa.array(["«Zoë's» 3 猫だ!".encode(), b"Bro\xffken\xe2"]).view(pa.string())
    assert join_words(split_terms(texts)) == ["zoë s 3 猫 だ", "bro ken"]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 10), st.integers(0, 6))
def test_each_window_has_one_fragment_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_units
):
    units = split_bytes(pa.array([*texts, *texts], pa.string()))
    window = ngram_size + extra_units
    fragments = Windowing(split_bytes, window, ngram_size).fragments(units)
    anchors = {}
    starts = []
    for position, count, anchor, may_repeat in zip(*fragments):
        window_starts = range(position, position + count)
        contents = [
            units.data[start : start + window].tobytes() for start in window_starts
        ]
        assert all(
            anchors.setdefault(content, anchor) == anchor for content in contents
        )
        assert may_repeat or len(set(contents)) == count
        starts += window_starts
    start_bounds = zip(units.offsets, units.offsets[1:] - window + 1)
    assert starts == [start for bounds in start_bounds for start in range(*bounds)]
