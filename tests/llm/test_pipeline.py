import corpus_pipeline
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_dataframe, collect_sorted_rows, values

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def write_tables(data_dir, doc_rows, benchmark_rows):
    labelled_rows = [(doc_id, text, "aa") for doc_id, text in doc_rows]
    make_documents(labelled_rows, LABELLED_DOCS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_dataframe("item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_each_filter_and_packs_remaining_documents(spark, tmp_path):
    original = generate_text(1, 2000)
    benchmark_text = generate_text(2, 30)
    rows = [
        (1, original),
        (2, replace_words(original, 7)),
        (3, "one text"),
        (4, "one  text\n"),
    ]
    rows += [(5, f"{generate_text(3, 50)} {benchmark_text}"), *make_edge_case_rows()]
    manifest = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, [(0, benchmark_text), (None, None)])
    )
    expected_ids = [
        None,
        -(1 << 63),
        1,
        4,
        9004,
        9006,
        9007,
        9008,
        9009,
        9010,
        9010,
        (1 << 63) - 1,
    ]
    assert values(manifest.where("piece = 0"), "doc_id") == expected_ids


def test_empty_corpus_produces_empty_manifest_with_expected_schema(spark, tmp_path):
    manifest = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert collect_sorted_rows(manifest) == []
    assert manifest.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
