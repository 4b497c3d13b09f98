"""Bitmaps of integer keys, packed 64 per row so that large key sets can be broadcast."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.operators.lookup import flag_key_exists
from starloom.settings import get_max_broadcast_keys


@dataclass(frozen=True)
class KeySet:
    """An exact bitmap of a column's values, stored as one 64-bit word per row of ``runs``."""

    key: str
    runs: DataFrame

    @classmethod
    def if_small(cls, df: DataFrame, key: str) -> "KeySet | None":
        """Build a bitmap of the keys in ``df``; return None if they are too sparse or non-integer."""
        if not is_integral_key(df, key):
            return None
        (word_count,) = df.agg(F.approx_count_distinct(_bitmap_word_index(key))).first()
        if word_count > get_max_broadcast_keys(df.sparkSession):
            return None
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), _bitmap_bit_position(key)
        )
        return cls(
            key,
            df.groupBy(_bitmap_word_index(key).alias("_run")).agg(
                F.bit_or(mask).alias("_bits")
            ),
        )

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the broadcast bitmap on key membership, without shuffling ``df``."""
        is_bit_set = F.getbit("_bits", _bitmap_bit_position(self.key)) == 1
        return df.join(
            F.broadcast(self.runs),
            (_bitmap_word_index(self.key) == F.col("_run")) & is_bit_set,
            how,
        )


def with_matched_key(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, set to the row's key if it exists in ``lookup_df`` and null otherwise."""
    if is_integral_key(df, key) and (key_set := KeySet.if_small(lookup_df, key)):
        flagged = key_set.join(df, "left").select(
            *df.columns, F.isnotnull("_run").alias(output_col)
        )
    else:
        flagged = flag_key_exists(df, lookup_df, key, output_col)
    return flagged.withColumn(output_col, F.when(F.col(output_col), F.col(key)))


def is_integral_key(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[key].dataType, IntegralType)


def _bitmap_word_index(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def _bitmap_bit_position(key: str) -> Column:
    return F.pmod(key, 64).cast("int")
