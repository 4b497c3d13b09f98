from unittest.mock import Mock, patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.storage.layout import MAX_RANGES, Layout
from starloom.storage.pointer import (
    MAX_ATTEMPTS,
    ConcurrentWriteError,
    retry_when_overtaken,
)
from starloom.storage.table import MissingTableError, Table
from tests.support.frames import assert_same_rows, create_dataframe, collect_sorted_rows


def rows(*records):
    return create_dataframe("part int, value string", records)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a folder, 100% odd", Layout(partition_by="part"))


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_empty_table_preserves_schema(table):
    table.overwrite(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.current().row_count == 0
    assert table.current().folders == []


def test_reader_keeps_snapshot_after_self_overwrite(table):
    table.overwrite(rows((1, "a"), (None, "b")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.upper("value")))
    assert collect_sorted_rows(snapshot_df) == [(None, "b"), (1, "a")]
    assert collect_sorted_rows(table.read()) == [(None, "B"), (1, "A")]


def test_failed_write_leaves_table_unchanged(table):
    table.overwrite(rows((1, "a")))
    failing_df = rows((1, "b"), (2, "c")).withColumn(
        "value",
        F.when(F.col("part") == 2, F.raise_error("disk full")).otherwise(
            F.col("value")
        ),
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_task_retries_do_not_double_count_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2)
    table = Table(spark, tmp_path)
    version = table.overwrite(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert version.row_count == table.read().count() == 50_000


def test_conflicting_write_fails_and_leaves_table_unchanged(spark, table):
    stale_snapshot = table.whole(table.overwrite(rows((1, "first"))))
    Table(spark, table.path).overwrite(rows((1, "faster")))
    with pytest.raises(ConcurrentWriteError):
        table.swap(stale_snapshot, rows((1, "slower")))
    assert collect_sorted_rows(table.read()) == [(1, "faster")]


def test_write_conflict_retry_backs_off_and_fails_after_max_attempts():
    mock_write = Mock(side_effect=ConcurrentWriteError)
    with patch("time.sleep") as mock_sleep, pytest.raises(ConcurrentWriteError):
        retry_when_overtaken(mock_write)()
    assert mock_write.call_count == mock_sleep.call_count + 1 == MAX_ATTEMPTS


def test_replace_rewrites_only_affected_partitions(table):
    table.overwrite(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    unaffected_folders = {
        folder for folder in table.current().folders if "part=1" not in folder
    }
    version = table.replace(create_dataframe("value string", [("a",)]), rows((3, "a")))
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]
    assert version.row_count == 4
    assert len(unaffected_folders) == 2
    assert unaffected_folders < set(version.folders)


def test_removed_partitions_do_not_reappear_in_later_versions(table):
    table.overwrite(rows((1, "a"), (None, "b"), (3, "c")))
    table.append(rows((4, "d"), (5, "e")))
    for value in ("a", "no such value", "b"):
        folders = table.replace(
            create_dataframe("value string", [(value,)]), rows()
        ).folders
    assert collect_sorted_rows(table.read()) == [(3, "c"), (4, "d"), (5, "e")]
    assert sorted(folder.rpartition("/")[2] for folder in folders) == [
        "part=3",
        "part=4",
        "part=5",
    ]


def test_replace_where_keeps_rows_where_predicate_is_null(table):
    table.overwrite(rows((1, "old"), (None, "undated")))
    table.replace_where(F.col("part") == 1, rows((1, "new"), (2, "ignored")))
    assert collect_sorted_rows(table.read()) == [(None, "undated"), (1, "new")]


def test_append_rejects_schema_mismatch(table):
    table.overwrite(rows((1, "a")))
    with pytest.raises(TypeError):
        table.append(create_dataframe("part int, value int", [(1, 1)]))


def test_self_overwrite_compacts_appends(spark, table):
    for batch_id in range(5):
        table.append(rows((1, str(batch_id))), {"batch": batch_id})
    reopened = Table(spark, table.path)
    version = reopened.overwrite(reopened.read(), reopened.marks())
    assert collect_sorted_rows(table.read()) == [
        (1, str(batch_id)) for batch_id in range(5)
    ]
    assert (version.number, len(version.folders), version.marks) == (6, 1, {"batch": 4})


def test_range_count_is_bounded_for_sparse_keys_and_outliers(spark):
    sparse_df = spark.range(2 * MAX_RANGES).select((F.col("id") * 2**20).alias("id"))
    outlier_df = spark.range(100_000).union(spark.range(2**62, 2**62 + 1))
    for keys_df in (sparse_df, outlier_df):
        layout, _ = Layout.by_key(spark, "id").fitted(keys_df)
        assert (
            2
            < keys_df.select(F.shiftright("id", layout.range_bits)).distinct().count()
            <= 8
        )


def test_surrogate_key_compresses_to_near_32_bytes(spark, tmp_path):
    keys_df = spark.range(20_000, numPartitions=1).withColumn(
        "key", surrogate_key("id")
    )
    table = Table(spark, tmp_path)
    table.overwrite(keys_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 40 * 20_000
    )
    assert_same_rows(table.read(), keys_df)
