from examples.first_warehouse import run_two_nightly_loads
from tests.support.frames import collect_sorted_rows


def test_first_warehouse_example_loads_incrementally_on_second_run(spark, capsys):
    assert collect_sorted_rows(run_two_nightly_loads(spark)) == [
        ("Ilse Varga", "Monday", "Garden", "SHIPPED", 12, 61),
        ("Ilse Varga", "Monday", "Lighting", "SHIPPED", 49, 61),
    ]
    assert "pulled {'src_orders': 1, 'src_payments': 1}" in capsys.readouterr().out
