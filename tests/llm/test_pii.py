"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
from ipaddress import IPv6Address

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.pii.detection import find_mentions, may_have_mentions
from starloom.llm.pii.names import FEMALE, GENDER_OF_NAME, GIVEN_NAMES, MALE
from starloom.llm.pii.replace import assign_surrogates, replace_personal_data
from starloom.llm.pii.surrogates import (
    generate_surrogate,
    luhn_checksum,
    match_mention_format,
)
from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.support.frames import create_dataframe, sort_rows, collect_sorted_rows

KEY = b"made up for the tests"


def make_surrogate(text, key=KEY, attempt=0):
    start, stop, kind, value, gender = find_mentions(text)[-1]
    return match_mention_format(
        text[start:stop], kind, generate_surrogate(key, kind, value, gender, attempt)
    )


@pytest.mark.parametrize(
    ("context", "written", "kind", "shape"),
    [
        (
            "mail",
            "Zoë.7@post.example.com",
            "email",
            r"[A-Z][a-z]{2}\.\d@[a-z]{4}\.[a-z]{7}\.com",
        ),
        ("mail", "иван@example.org", "email", r"[а-я]{4}@[a-z]{7}\.org"),
        ("call", "+1 (017) 555-7713", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("call", "+44 20 7946 0958", "phone", r"\+44 \d\d \d{4} \d{4}"),
        ("call", "202 555 0143", "phone", r"\d{3} \d{3} \d{4}"),
        (
            "from",
            "2001:db8::8a2e:370",
            "ipv6",
            r"2001:[\da-f]{3}::[\da-f]{4}:[\da-f]{3}",
        ),
        ("from", "FDAB:0:0:0:0:0:ABC:DE", "ipv6", r"FDAB(:0){5}:[\dA-F]{3}:[\dA-F]{2}"),
        ("at", "221 Old Vey Street", "street", r"[1-9]\d\d( [A-Z][a-z]{2}){2} Street"),
        ("au", "12, rue de la Quenne", "street", r"[1-9]\d, rue de la [A-Z][a-z]{5}"),
        ("en", "Calle del Oro, 7", "street", r"Calle del [A-Z][a-z]{2}, [1-9]"),
        ("in der", "Ebbingstraße 45", "street", r"[A-Z][a-z]{5}straße [1-9]\d"),
        ("from", "192.0.2.14", "ip", r"\d{3}\.\d\.\d\.\d\d"),
        ("pay", "4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
        ("id", "078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
        ("to", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
        ("to", "FR1420041010050500013M02606", "iban", r"FR\d{19}[A-Z]\d{5}"),
        ("Bearer", "madeup.forthe.testonly", "secret", r"[a-z]{6}\.[a-z]{6}\.[a-z]{8}"),
        (
            "SECRET_ACCESS_KEY  =",
            "made/up+4you",
            "secret",
            r"[a-z]{4}/[a-z]{2}\+\d[a-z]{3}",
        ),
        ("password:", "not!real#99", "secret", r"[a-z]{3}\W[a-z]{4}\W\d\d"),
        ("token =", "00ff00ff00ff00ff", "secret", r"(\d\d[a-f]{2}){4}"),
        ("key", "ghp_madeUpForTheTestOnly", "secret", r"ghp_[a-z]{4}[A-Z][a-zA-Z]{15}"),
        ("says Mr.", "Marrowby", "family_name", r"[A-Z][a-z]+"),
        ("Ольга", "Вымыслова", "family_name", r"[А-Я][а-я]+ова"),
        ("Νίκος", "Φανταστικος", "family_name", r"[Α-Ω][α-ω]+ος"),
    ],
)
def test_surrogate_preserves_mention_kind_script_and_format(
    context, written, kind, shape
):
    text = f"{context} {written}."
    mention = find_mentions(text)[-1]
    assert (text[mention.start : mention.stop], mention.kind) == (written, kind)
    assert may_have_mentions(pa.array([text])).to_pylist() == [True]
    assert re.fullmatch(shape, make_surrogate(text))
    other_surrogates = make_surrogate(text, key=b"another"), make_surrogate(
        text, attempt=7
    )
    assert len({written, make_surrogate(text), *other_surrogates}) == 4


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ('{"password": "(madeUp123)&more!"}', "(madeUp123)&more!"),
        ("token = 'eyJtYWRlIjox.eyJ1cCI6Mn0.c2ln'", "eyJtYWRlIjox.eyJ1cCI6Mn0.c2ln"),
        ("postgres://shop:madeUp@db.example.com/orders", "madeUp"),
        ("https://example.com/?token=madeUp123&page=2", "madeUp123"),
    ],
)
def test_detects_full_secret_value(text, secret):
    assert [(mention.kind, mention.value) for mention in find_mentions(text)] == [
        ("secret", secret)
    ]


def test_equivalent_ipv6_notations_get_same_surrogate():
    notations = (
        "2001:db8::1f",
        "2001:DB8:0:0:0:0:0:1F",
        IPv6Address("2001:db8::1f").exploded,
    )
    assert len({IPv6Address(make_surrogate(address)) for address in notations}) == 1
    assert [len(make_surrogate(address)) for address in notations] == list(
        map(len, notations)
    )


TEXT_FRAGMENTS = (
    "2001",
    "fdab",
    ":",
    "::",
    ":0",
    ":1f",
    "0",
    "7",
    " ",
    ".",
    "@",
    "'",
    "!",
    "é",
    "İz",
    "://",
    "token=",
    "Bearer ",
    "madeupword",
    "12 ",
    "Pell",
    " Road",
    "rue ",
    "Calle ",
    "gasse 3",
)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_every_mention_passes_prefilter_and_can_be_replaced(text):
    for start, stop, kind, value, gender in find_mentions(text):
        assert may_have_mentions(pa.array([text])).to_pylist() == [True]
        surrogate = generate_surrogate(KEY, kind, value, gender, attempt=9)
        assert (
            match_mention_format(text[start:stop], kind, surrogate) != text[start:stop]
        )


def test_surrogates_have_valid_check_digits():
    assert luhn_checksum(make_surrogate("4111111111111111")) == 0
    iban = make_surrogate("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_given_name_surrogates_are_distinct_and_preserve_script_and_gender():
    for names in GIVEN_NAMES.values():
        surrogates = [
            generate_surrogate(KEY, "given_name", name, None, 0) for name in names
        ]
        assert sorted(surrogates) == sorted(names)
        assert not any(name == surrogate for name, surrogate in zip(names, surrogates))


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3.4.5",
        "on 2026-01-02 at 10:30",
        "taken 2026:01:02 10:30:00",
        "pi is 3.1415926535897932",
        "Mary had a lamb",
        "Face::add and 2001::0",
        "Bearer of 100 000 000 letters",
        "https://example.com:8080/a",
    ],
)
def test_text_without_pii_has_no_mentions(text):
    assert find_mentions(text) == []


def test_long_repetitive_text_is_scanned_in_linear_time():
    assert find_mentions(f"{'a.' * 200_000}@ {'7' * 200_000}") == []
    assert (
        find_mentions(f"{'2001:' * 50_000} {'://a:' * 50_000} {'1 Vey ' * 50_000}")
        == []
    )


def test_surrogates_are_consistent_across_corpus_and_clean_texts_are_unchanged():
    pii_row = (
        1,
        "Mary Pell met Dr. John Quist; PELL called 202-555-0143, and Mary left.",
    )
    rows = [
        pii_row,
        pii_row,
        (2, "Ms. Pell: +1 (202) 555-0143"),
        (None, "Mrs. Ysolde Varga"),
    ]
    result = replace_personal_data(
        make_documents([*rows, *make_edge_case_rows()]), KEY
    ).collect()
    assert sort_rows(row[:2] for row in result if not row.spans) == sort_rows(
        make_edge_case_rows()
    )

    changed_rows = [row for row in result if row.spans]
    surrogates_by_doc = {
        row.doc_id: [row.text[start:stop] for start, stop, _ in row.spans]
        for row in changed_rows
    }
    mary, pell, john, quist, _, phone, _ = surrogates_by_doc[1]
    expected_text = f"{mary} {pell} met Dr. {john} {quist}; {pell.upper()} called {phone}, and {mary} left."
    assert [row.text for row in changed_rows if row.doc_id == 1] == [
        expected_text,
        expected_text,
    ]
    assert surrogates_by_doc[2] == [pell, f"+1 ({phone[:3]}) {phone[4:]}"]
    assert (GENDER_OF_NAME[mary.lower()], GENDER_OF_NAME[john.lower()]) == (
        FEMALE,
        MALE,
    )
    assert surrogates_by_doc[None][0].endswith("a")
    assert not re.search("Mary|Pell|John|Quist|0143", expected_text)


def test_resolves_surrogate_collisions_in_dense_ip_range():
    ips = [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(400)]
    assert (
        len({generate_surrogate(KEY, "ip", value, None, 0) for value in ips} - set(ips))
        < 400
    )
    entities = create_dataframe(
        "kind string, value string, gender string", [("ip", ip, None) for ip in ips]
    )
    surrogate_by_ip = dict(
        collect_sorted_rows(assign_surrogates(entities, KEY), "value", "surrogate")
    )
    assert sorted(surrogate_by_ip) == sorted(ips)
    assert len(set(surrogate_by_ip.values()) - set(ips)) == 400


def test_accepts_empty_input_and_rejects_empty_key():
    assert replace_personal_data(make_documents([]), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(make_documents([]), b"")
