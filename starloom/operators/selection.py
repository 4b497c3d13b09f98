"""Filter a large table by a small set of rows, at a cost that scales with the small set."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.operators.key_set import KeySet, is_integral_key
from starloom.operators.lookup import fits_broadcast, lookup
from starloom.settings import get_max_broadcast_keys
from starloom.storage.scratch import pin


@dataclass(frozen=True)
class Selection:
    """A set of at most ``count`` rows, with min/max bounds for some of its columns.

    The count determines whether the keys can be broadcast to avoid shuffling the large table.
    Above that limit, a ``KeySet`` bitmap is tried instead. The bounds are pushed down to the table
    scan, where Parquet statistics skip out-of-range files.
    """

    rows: DataFrame
    count: int
    bounds: Mapping[str, tuple[int | None, int | None]] = field(default_factory=dict)
    _key_sets: dict[str, KeySet | None] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def pinned(cls, df: DataFrame) -> "Selection":
        """Materialize ``df``, collecting its row count and integer column bounds during the write."""
        integer_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        min_exprs = [F.min(name).alias(f"low {name}") for name in integer_cols]
        max_exprs = [F.max(name).alias(f"high {name}") for name in integer_cols]
        observation = Observation()
        observed = df.observe(
            observation, F.count("*").alias("count"), *min_exprs, *max_exprs
        )
        materialized = pin(observed, compact=True)
        metrics = observation.get
        bounds = {
            name: (metrics[f"low {name}"], metrics[f"high {name}"])
            for name in integer_cols
        }
        return cls(materialized, metrics["count"], bounds)

    def union(self, other: "Selection") -> "Selection":
        """Union two selections, merging their counts and bounds without rescanning."""
        if not (self.count and other.count):
            return self if self.count else other
        bounds = {}
        for name in self.bounds.keys() & other.bounds.keys():
            endpoints = {*self.bounds[name], *other.bounds[name]} - {None}
            bounds[name] = min(endpoints, default=None), max(endpoints, default=None)
        return Selection(
            self.rows.unionByName(other.rows), self.count + other.count, bounds
        )

    def pick(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` that match the selection on ``keys`` (semi join)."""
        if not self.count:
            return df.limit(0)
        for key in self.bounds.keys() & set(keys):
            df = df.where(F.col(key).between(*self.bounds[key]))
        return self._join(df, list(keys), "left_semi")

    def spare(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` that do not match the selection on ``keys`` (anti join)."""
        return self._join(df, list(keys), "left_anti") if self.count else df

    def is_broadcast(self, *keys: str) -> bool:
        """Return whether ``keys`` can be broadcast, so that filtering a table needs no shuffle."""
        return fits_broadcast(self.rows.select(*keys), self.count) or bool(
            self._packed(*keys)
        )

    def _packed(self, key: str, *other_keys: str) -> KeySet | None:
        if other_keys:
            return None
        if key not in self._key_sets:
            self._key_sets[key] = KeySet.if_small(self.rows, key)
        return self._key_sets[key]

    def _join(self, df: DataFrame, keys: list[str], how: str) -> DataFrame:
        keys_df = self.rows.select(*keys)
        if fits_broadcast(keys_df, self.count):
            return df.join(F.broadcast(keys_df), keys, how).select(*df.columns)
        if (key_set := self._packed(*keys)) and is_integral_key(df, *keys):
            return key_set.join(df, how)
        if self.count > get_max_broadcast_keys(df.sparkSession):
            # Keys compress so well that Spark might still broadcast them based on file size.
            keys_df = keys_df.hint("merge")
        if len(keys) == 1:
            return lookup(df, keys_df.distinct(), *keys, how)
        return df.join(keys_df, keys, how).select(*df.columns)
