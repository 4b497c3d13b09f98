import pytest
from pyspark.sql import functions as F

from starloom.llm.queries import URL_RULES
from starloom.llm.url_filter import canonical_url, classify_urls
from tests.support.frames import (
    get_executed_plan,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
)

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages(rows):
    colliding_columns = dict.fromkeys(
        ["host", "path", "rule", "verdict", "form", "listed"], F.lit("extra")
    )
    return create_dataframe("page_id bigint, url string", rows).withColumns(
        colliding_columns
    )


def test_longest_matching_rule_takes_precedence():
    cases = {
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://A.Example.NET/en/?q#f": (
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/x://y.net/": ("É.org", "/fr/x://y.net/", "org/fr/", "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(
        make_pages(list(enumerate(cases))), create_dataframe(RULES_SCHEMA, URL_RULES)
    )
    expected = [
        (page_id, *fields, False) for page_id, fields in enumerate(cases.values())
    ]
    assert collect_sorted_rows(result) == expected
    assert "Python" not in get_executed_plan(result)


def test_handles_edge_case_rules_and_rows():
    rules = [
        ("A.org", "/ad", "block"),
        ("a.org", "/ad", "allow"),
        ("b.org", None, "block"),
        ("b.org", None, "block"),
        (None, "/", "block"),
    ]
    nested_url = f"http://{'sub.' * 5000}b.org{'/folder' * 5000}"
    rows = [
        (1, "http://a.org/adverts"),
        (1, "http://a.org/adverts"),
        (1, "http://a.org/a"),
    ]
    rows += [(None, "http://b.org"), (None, "http://c.org/"), (2, nested_url)]
    result = classify_urls(make_pages(rows), create_dataframe(RULES_SCHEMA, rules))
    expected = [(1, "a.org/ad", "block"), (1, "a.org/ad", "block"), (1, None, "allow")]
    expected += [(None, "b.org", "block"), (None, None, "allow"), (2, "b.org", "block")]
    assert collect_sorted_rows(result, "page_id", "rule", "verdict") == sort_rows(
        expected
    )


def test_rejects_unknown_verdict():
    with pytest.raises(Exception, match="neither allow nor block: rule net/"):
        classify_urls(
            make_pages([]), create_dataframe(RULES_SCHEMA, [("net", "/", "maybe")])
        )


def test_equivalent_urls_have_same_canonical_form():
    # These are dummy credentials.
    urls = [
        "https://me:pw@WWW.A.org.:443/x/?b=2&utm_source=f&a=1#top",
        "http://a.org/x?a=1&b=2",
    ]
    canonical_df = make_pages(list(enumerate([*urls, "no host"]))).select(
        canonical_url(F.col("url"))
    )
    assert collect_sorted_rows(canonical_df) == [
        (None,),
        ("a.org/x?a=1&b=2",),
        ("a.org/x?a=1&b=2",),
    ]


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 0, "max_blocks": 1}])
def test_blocklist_matching_is_exact_even_with_saturated_bloom_filter(options):
    rows = [
        (page_id, f"https://www.site.org/{page_id}/?utm_source=x")
        for page_id in range(3000)
    ]
    blocklist = create_dataframe(
        "url string", [(None,), *((f"http://site.org/{n}",) for n in range(0, 3000, 3))]
    )
    rules = create_dataframe(RULES_SCHEMA, [("site.org", "/3/", "allow")])
    result = classify_urls(make_pages(rows), rules, blocklist, **options)
    assert collect_sorted_rows(result, "page_id", "listed", "verdict") == [
        (n, n % 3 == 0, "block" if n % 3 == 0 and n != 3 else "allow")
        for n in range(3000)
    ]


def test_empty_rules_or_pages_block_nothing():
    result = classify_urls(
        make_pages([(1, "http://a.net/")]), create_dataframe(RULES_SCHEMA, [])
    )
    assert collect_sorted_rows(result, "verdict") == [("allow",)]
    assert (
        classify_urls(
            make_pages([]), create_dataframe(RULES_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
