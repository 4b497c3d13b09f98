from pyspark.sql import functions as F

from starloom.operators.lookup import flag_key_exists, semi_join, lookup
from tests.support.frames import (
    get_executed_plan,
    create_dataframe,
    collect_sorted_rows,
)
from tests.support.sessions import SKEW_JOIN_CONF, settings


def test_lookup_keeps_null_key_rows_unmatched():
    df = create_dataframe("key int", [(1,), (2,), (None,)])
    lookup_df = create_dataframe("key int, label string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


def test_lookup_matches_int_and_bigint_keys():
    lookup_df = create_dataframe(
        "key bigint, label string", [(1, "one"), (2**40, "wide")]
    )
    assert collect_sorted_rows(
        lookup(create_dataframe("key int", [(1,)]), lookup_df, "key")
    ) == [(1, "one")]


def test_existence_checks_do_not_fan_out_on_duplicate_keys():
    df = create_dataframe("key int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_dataframe("key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(semi_join(df, lookup_df, "key")) == [(1,), (1,)]
    flagged_df = flag_key_exists(df, lookup_df, "key", "is_known")
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = (
        lookup(df, lookup_df, "key").groupBy("key").agg(F.max("payload"), F.max("size"))
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(joined_df)
