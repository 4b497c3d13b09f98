"""Tests for fuzzy account matching. Names and cities are fictional, and typos are intentional."""

from starloom.matching.groups import group_accounts, build_signature_edges
from starloom.matching.similar import find_similar_accounts
from starloom.sources.schemas import CUSTOMERS
from tests.support.frames import day, create_dataframe, collect_sorted_rows
from tests.support.statements import assert_result_schema


def make_accounts(*rows):
    return create_dataframe(CUSTOMERS, [(*row, day(1)) for row in rows])


def collect_matches(*rows):
    return collect_sorted_rows(
        find_similar_accounts(make_accounts(*rows)),
        "customer_a",
        "customer_b",
        "match_kind",
    )


def test_name_variants_match_within_same_city():
    assert collect_matches(
        (1, "Zoë Marrowby", "Port Vey"),
        (2, " ZOE  MARROW-BY\t", "port  vey"),
        (3, "Zoe Marowby", "Port Vey"),
        (4, "Ilse Quenneville", "Port Vey"),
        (5, "Ilse Quennevilel", "Port Vey"),
        (6, "Ilse Quenneville-Oakes", "Lowmoor"),
        (4, "Ilse Quenneville", "Lowmoor"),
        (7, "Tam Oro", "Ebbing"),
        (8, "Tam Bertil Oro", "Ebbing"),
    ) == [
        (1, 2, "same_name"),
        (1, 3, "typing_slip"),
        (4, 5, "typing_slip"),
        (4, 6, "added_name"),
        (7, 8, "added_name"),
    ]


def test_different_cities_short_names_and_blanks_do_not_match():
    assert not collect_matches(
        (1, "Zoe Marrowby", "Port Vey"),
        (1, "Zoe Marowby", "Port Vey"),
        (2, "Zoe Marrowby", "Lowmoor"),
        (None, "Zoe Marrowby", "Lowmoor"),
        (3, "Tam Oro", "Ebbing"),
        (4, "Tim Oro", "Ebbing"),
        (5, "Ana Maria Pell", "Ebbing"),
        (6, "Ana Maria Quist", "Ebbing"),
        *((customer_id, " - ", "Ebbing") for customer_id in (7, 8)),
        *((customer_id, "Ilse Varga", None) for customer_id in (9, 10)),
    )


def test_short_names_multiple_added_names_and_special_characters_match():
    cases = [
        ("Ana Pell", "Ana Pel", "typing_slip"),
        ("Ilse Varga", "Ilse Varga Oakes Moor", "added_name"),
        ("Bjørn Sørensen", "Bjorn Sorensen", "same_name"),
        ("Michał Kołęda", "Michal Koleda", "same_name"),
        ("Jörg Weiß", "Jorg Weiss", "same_name"),
    ]
    rows = [
        (2 * i + n, case[n], "Ebbing") for i, case in enumerate(cases) for n in (0, 1)
    ]
    assert collect_matches(*rows) == [
        (2 * i, 2 * i + 1, case[2]) for i, case in enumerate(cases)
    ]


def test_transitive_matches_share_group_id():
    names = ["Zoe Marrowby", "Zoe Marrowbi", "Zoe Marrowbe"]
    matches_df = find_similar_accounts(
        make_accounts(*((i, name, "Ebbing") for i, name in enumerate(names, 5)))
    )
    assert_result_schema(matches_df, "similar_customer_matches")
    assert collect_sorted_rows(matches_df, "group_id") == [(5,), (5,)]


def test_detects_typo_at_end_of_long_name():
    name = "Abelard" * 140
    assert collect_matches((1, f"{name}x", "Ebbing"), (2, f"{name}y", "Ebbing")) == [
        (1, 2, "typing_slip")
    ]


def test_duplicate_accounts_produce_one_match_each():
    matches = collect_matches(
        *((customer_id, "Zoe Marrowby", "Ebbing") for customer_id in range(500))
    )
    assert matches == [(0, customer_id, "same_name") for customer_id in range(1, 500)]


def test_groups_accounts_across_city_changes():
    versions_df = make_accounts(
        (3, "Ana Pell", "Ebbing"),
        (2, "ANA PELL ", "ebbing"),
        (2, "Ana Pell", "Lowmoor"),
        (1, "ana pell", "lowmoor"),
        (4, "Ana Pell", " "),
        (5, "Ana Pell", ""),
    )
    groups = collect_sorted_rows(
        group_accounts(versions_df, build_signature_edges(versions_df))
    )
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
