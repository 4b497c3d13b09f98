from starloom.operators.validity import is_valid, get_rejected_rows, require_positive
from tests.support.frames import create_dataframe, collect_sorted_rows


def test_rows_are_valid_or_rejected_by_first_failed_rule():
    rules = require_positive("qty") + require_positive("price")
    df = create_dataframe(
        "qty int, price int", [(1, 1), (None, -1), (0, None), (2, None), (3, 0)]
    )
    assert collect_sorted_rows(df.where(is_valid(rules))) == [(1, 1)]
    assert collect_sorted_rows(get_rejected_rows(df, rules)) == [
        (None, -1, "null_qty"),
        (0, None, "non_positive_qty"),
        (2, None, "null_price"),
        (3, 0, "non_positive_price"),
    ]
