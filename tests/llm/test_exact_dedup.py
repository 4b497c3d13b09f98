from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from starloom.llm.bloom import BloomFilter
from starloom.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    profile_texts,
)
from tests.llm.brute_force import words
from tests.llm.corpora import (
    corpus_order,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import sort_rows, collect_sorted_rows


def test_duplicate_groups_match_brute_force(any_size):
    text = generate_text(1, 80)
    texts = [
        text,
        text,
        f" {text}\n",
        f"{text}\t ",
        text.upper(),
        f"{text}\u00a0",
        "é é",
        "éé  ",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    groups = defaultdict(list)
    for row in rows:
        groups["".join(words(row[1]))].append(row)
    expected = []
    for group in groups.values():
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), corpus_order(row))
        )
        expected += [
            (row[0], canonical_row[0], len(group), row == canonical_row)
            for row in group
        ]
    result = group_exact_duplicates(make_documents(rows))
    assert collect_sorted_rows(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(expected)


def test_hashes_only_texts_with_same_length_and_prefix():
    prefix = "s" * 64
    docs = make_documents(
        [(1, "other length"), (2, "t" * 65), (3, f"{prefix}a"), (4, f"{prefix} b")]
    )
    result = group_exact_duplicates(docs, profile_texts(docs))
    digests = [sha256(f"{prefix}{suffix}".encode()).hexdigest() for suffix in "ab"]
    assert collect_sorted_rows(result, "doc_id", "kept", "text_sha256") == [
        (1, True, None),
        (2, True, None),
        (3, True, digests[0]),
        (4, True, digests[1]),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(any_size):
    rows = [
        (1, "ab", "x"),
        (2, "a b", "y"),
        (2, "a b", "z"),
        (3, None, None),
        (None, "c", "w"),
    ]
    docs = make_documents(rows, "doc_id int, text string, source string")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "source") == sort_rows(
        [rows[1], rows[3], rows[4]]
    )


def test_empty_input_returns_no_rows():
    assert drop_exact_duplicates(make_documents([])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(0, 100_000, 20)
    probes = spark.range(100_000)
    hits = BloomFilter.of(members, "id", 5000).possible_hits(probes, "id")
    true_positives, false_positives = hits.agg(
        F.expr("count_if(id % 20 = 0)"), F.expr("count_if(id % 20 > 0)")
    ).first()
    assert true_positives == 5000
    assert false_positives < 300


def test_bloom_filter_respects_max_blocks(spark):
    bloom = BloomFilter.of(spark.range(100_000), "id", 100_000, max_blocks=4)
    assert bloom.blocks.count() == 4
    assert bloom.possible_hits(spark.range(100_000), "id").count() == 100_000
