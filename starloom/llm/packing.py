"""Pack document pieces into as few training sequences as possible, without splitting them.

A single plan is computed for the whole corpus from the histogram of piece lengths. It reserves
numbered slots for each length. Pieces are ranked within their length and joined to the matching
slot. The sizes of both the histogram and the plan are bounded by the sequence capacity.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.frames import records_to_df
from starloom.llm.execution import store
from starloom.llm.packing_plan import PackingPattern, plan_sequences
from starloom.settings import get_shuffle_partitions

# Frequent lengths are salted before ranking; each task gets about this many salt buckets.
_SALT_BUCKETS_PER_TASK = 8


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0 and have no gaps. All other columns are preserved, and duplicate
    rows each get their own slot. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("int")
    counts = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = records_to_df(
        pieces.sparkSession,
        _generate_slots(plan_sequences(counts, capacity)),
        "length int, first_rank bigint, slots bigint, per_sequence bigint,"
        " first_sequence bigint, first_offset bigint",
    )
    ranked = _rank_within_lengths(
        pieces.select(F.struct("*").alias("row"), length), counts
    )
    joined = ranked.join(F.broadcast(slots), "length").selectExpr(
        "*", "rank - first_rank AS slot"
    )
    return joined.where("slot >= 0 AND slot < slots").selectExpr(
        "row.*",
        "first_sequence + slot div per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` in offset order and its piece ``lengths`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[dict]:
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "slots": per_sequence * num_sequences,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences


def _rank_within_lengths(df: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank rows from 0 within each length, salting frequent lengths to avoid skew.

    There is at most one salt bucket per length, plus ``_SALT_BUCKETS_PER_TASK`` per shuffle
    partition.
    """
    spark = df.sparkSession
    bucket_size = (
        sum(counts.values()) // (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
        + 1
    )
    records = [
        {"length": length, "lanes": count // bucket_size + 1}
        for length, count in counts.items()
    ]
    bucket_counts = records_to_df(spark, records, "length int, lanes bigint")
    salted = df.join(F.broadcast(bucket_counts), "length").withColumn(
        "turn", F.xxhash64("row")
    )
    salted = salted.withColumn("lane", F.pmod("turn", "lanes"))

    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("turn")
    )
    numbered = salted.withColumn("number", row_number).join(
        F.broadcast(bucket_offsets), ["length", "lane"]
    )
    return numbered.selectExpr("row", "length", "before + number - 1 AS rank")
