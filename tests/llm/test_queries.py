"""Validate queries on the sample corpus against reference SQL, brute force or held-out labels."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, statements
from tests.llm import brute_force
from tests.support.frames import sort_rows, collect_sorted_rows


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATE_GROUPS),
        (queries.substring_dedup, statements.REPEATED_WORD_WINDOWS),
        (queries.url_filter, statements.URL_VERDICTS),
    ],
    ids=["exact_dedup", "substring_dedup", "url_filter"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert collect_sorted_rows(result) == sort_rows(zip(*expected.to_pydict().values()))


def test_suffix_array_digests_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.suffix_array_dedup(spark, sample_dir)
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force.remove_duplicate_spans(
            rows, brute_force.utf8, 100
        )
    )


def test_simhash_groups_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    roots = brute_force.hamming_components(set(fingerprints.values()), 4)
    canonical_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert collect_sorted_rows(
        queries.simhash_dedup(spark, sample_dir).drop("kept")
    ) == sort_rows(
        (doc_id, f"{value:016x}", canonical_ids[roots[value]])
        for doc_id, value in fingerprints.items()
    )


def test_language_id_is_accurate_and_calibrated_on_held_out_data(
    spark, larger_sample_dir
):
    languages = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_sorted_rows(
        queries.language_id(spark, larger_sample_dir).where("held_out")
    )
    accuracy = sum(
        languages[doc_id] == lang_pred for doc_id, _, lang_pred, _ in predictions
    ) / len(predictions)
    assert accuracy >= 0.99
    assert sum(score for *_, score in predictions) / len(predictions) == pytest.approx(
        accuracy, abs=0.05
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(
    spark, larger_sample_dir
):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_sorted_rows(
        queries.toxicity(spark, larger_sample_dir).where("held_out")
    )
    toxic_preds, clean_preds = (
        [row[-1] for row in scored_rows if labels.get(row[0]) == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) / len(toxic_preds) >= 0.5
    assert sum(clean_preds) / len(clean_preds) <= 0.02
