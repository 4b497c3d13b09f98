"""Predict the probability that an order is returned, using features known at order time."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.frames import records_to_df
from starloom.operators.lookup import flag_key_exists, lookup
from starloom.storage.pointer import retry_when_overtaken
from starloom.storage.scratch import pin
from starloom.storage.table import Table

# Pseudo-count of orders used to smooth a category's return rate towards the overall rate.
PRIOR_ORDERS = 20

_REGULARISATION = 0.001
_WEIGHTS_SCHEMA = "intercept double, effect_weight double, value_weight double"


def build_order_features(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with its date, log value and the ``category`` of its first line."""
    orders = order_lines.groupBy("order_id", "order_date").agg(
        F.min_by("product_id", "order_item_id").alias("product_id"),
        F.log1p(F.sum("line_total")).alias("log_value"),
    )
    enriched_orders = lookup(
        orders, products.select("product_id", "category_id"), "product_id"
    )
    # Wrap the category in a struct so that it works as a null-safe join key.
    category = F.struct("category_id").alias("category")
    return enriched_orders.select("order_id", "order_date", "log_value", category)


def label_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``was_returned``, which is true if any return references the order."""
    return flag_key_exists(orders, returns, "order_id", "was_returned")


@dataclass(frozen=True)
class ReturnRiskModel:
    """Logistic regression on order value and on the log odds ratio of the order's category."""

    category_effects: DataFrame
    intercept: float
    effect_weight: float
    value_weight: float

    @classmethod
    def train(cls, labelled_orders: DataFrame) -> "ReturnRiskModel":
        effects = pin(_compute_category_effects(labelled_orders))
        examples = _with_category_effect(labelled_orders, effects).select(
            F.col("was_returned").cast("double").alias("label"),
            array_to_vector(F.array("effect", "log_value")).alias("features"),
        )
        # Add one all-zero example per class so the fit is defined even if a class is missing.
        dummy_examples = labelled_orders.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double"), array_to_vector(F.lit([0.0, 0.0]))
        )
        model = LogisticRegression(regParam=_REGULARISATION).fit(
            examples.union(dummy_examples)
        )
        return cls(effects, model.intercept, *map(float, model.coefficients.toArray()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReturnRiskModel":
        """Load the model most recently saved at ``path``."""
        model_df = Table(spark, path).read()
        weights = (
            model_df.where(F.isnotnull("intercept")).drop("category", "effect").first()
        )
        return cls(
            model_df.where(F.isnull("intercept")).select("category", "effect"), *weights
        )

    @retry_when_overtaken
    def save(self, path: str) -> None:
        """Overwrite the model at ``path``. Weights and effects share a table to update atomically."""
        spark = self.category_effects.sparkSession
        weights = records_to_df(spark, [vars(self)], _WEIGHTS_SCHEMA)
        model_df = weights.unionByName(self.category_effects, allowMissingColumns=True)
        Table(spark, path).overwrite(model_df)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, between 0 and 1. Categories unseen in training get an effect of zero."""
        log_odds = (
            self.intercept
            + self.effect_weight * F.col("effect")
            + self.value_weight * F.col("log_value")
        )
        risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
        return _with_category_effect(orders, self.category_effects).select(
            *orders.columns, risk
        )


def _compute_category_effects(labelled_orders: DataFrame) -> DataFrame:
    order_count = F.count("*")
    return_count = F.count_if("was_returned")
    overall_rate = labelled_orders.agg((return_count + 1) / (order_count + 2)).first()[
        0
    ]
    smoothed_rate = (return_count + PRIOR_ORDERS * overall_rate) / (
        order_count + PRIOR_ORDERS
    )
    effect = _log_odds(smoothed_rate) - _log_odds(F.lit(overall_rate))
    return labelled_orders.groupBy("category").agg(effect.alias("effect"))


def _with_category_effect(orders: DataFrame, effects: DataFrame) -> DataFrame:
    return lookup(orders, effects, "category").fillna({"effect": 0.0})


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
