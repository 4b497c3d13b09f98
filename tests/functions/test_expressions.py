import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.numbers import floor_div, mul_divmod
from starloom.functions.text import (
    blank_to_null,
    normalized_words,
    trim_title,
    trim_upper,
)
from tests.support.frames import create_dataframe, collect_sorted_rows


def evaluate(expression, data_type, value):
    return create_dataframe(f"x {data_type}", [(value,)]).select(expression).first()[0]


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        (" o'BREL zu-ka ", "O'brel Zu-ka"),
        ("émile  ÅS", "Émile  Ås"),
        ("\tana MO", "\tana mo"),
        ("   ", ""),
        (None, None),
    ],
)
def test_trim_title_treats_only_spaces_as_word_boundaries(raw, clean):
    assert evaluate(trim_title("x"), "string", raw) == clean


def test_trim_upper_preserves_tabs_and_newlines():
    assert evaluate(trim_upper("x"), "string", " \tcrédit\n ") == "\tCRÉDIT\n"


@pytest.mark.parametrize(("raw", "kept"), [(" \t ", None), ("", None), (" a ", " a ")])
def test_blank_text_becomes_null(raw, kept):
    assert evaluate(blank_to_null(F.col("x")), "string", raw) == kept


def test_normalized_words_lowercases_and_strips_accents_and_symbols():
    words = evaluate(normalized_words("x"), "string", " Zoë O'Brél-ÅS ")
    assert words == ["zoe", "obrel", "as"]


def test_surrogate_key_hashes_id_regardless_of_integer_type():
    digest = hashlib.sha256(b"42").hexdigest()
    assert evaluate(surrogate_key("x"), "int", 42) == digest
    assert evaluate(surrogate_key("x"), "bigint", 42) == digest
    assert evaluate(surrogate_key("x"), "bigint", None) is None


def test_date_key():
    assert evaluate(date_key("x"), "date", date(2024, 2, 29)) == 20240229
    assert evaluate(date_key("x"), "date", None) is None


@pytest.mark.parametrize("dividend", [7, -7, 0, 2**62 + 1])
def test_floor_division_is_exact(dividend):
    assert evaluate(floor_div(F.col("x"), 3), "bigint", dividend) == dividend // 3


@pytest.mark.parametrize(
    ("amount", "part", "whole"),
    [(100, 1, 3), (10**12, 10**18, 3 * 10**18), (7, 10**20, 10**21 + 1)],
)
def test_mul_divmod_is_exact_beyond_64_bits(amount, part, whole):
    schema = "amount bigint, part decimal(24,0), whole decimal(34,0)"
    df = create_dataframe(schema, [(amount, Decimal(part), Decimal(whole))])
    result = mul_divmod(F.col("amount"), F.col("part"), F.col("whole"))
    assert collect_sorted_rows(df.select(*result)) == [divmod(amount * part, whole)]
