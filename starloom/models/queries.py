"""Queries that train and apply the models on a folder of source tables or a warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.warehouse import resolve_artifact_warehouse, open_layers
from starloom.models.demand import forecast_daily_units
from starloom.models.recommendations import recommend_products
from starloom.models.return_risk import (
    ReturnRiskModel,
    build_order_features,
    label_orders,
)
from starloom.models.segments import assign_segments, compute_rfm_features
from starloom.plans.gold import Calendar
from starloom.sources.schemas import PRODUCTS, RETURNS
from starloom.storage.scratch import pin

DEFAULT_TRAINING_PERIOD = Calendar(date(2026, 1, 1), date(2026, 11, 30))
DEFAULT_HORIZON = Calendar(date(2026, 12, 1), date(2026, 12, 31))
DEFAULT_SCORE_FROM = date(2026, 9, 1)

logger = logging.getLogger(__name__)


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = DEFAULT_SCORE_FROM,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a return risk model on orders before ``score_from``, save it, and score later orders.

    The model is saved to ``model_folder``, by default ``models/return_risk`` under the artifact
    warehouse root, and is reloaded from there for scoring.
    """
    layers = open_layers(spark, data_dir)
    model_path = model_folder or _risk_model_path(spark, data_dir)
    features = build_order_features(layers["order_lines"], layers[PRODUCTS])
    labelled_orders = pin(label_orders(features, layers[RETURNS]))
    ReturnRiskModel.train(labelled_orders.where(F.col("order_date") < score_from)).save(
        model_path
    )
    logger.info("return risk model stored in %s", model_path)
    holdout_orders = labelled_orders.where(F.col("order_date") >= score_from)
    scored = ReturnRiskModel.load(spark, model_path).score(holdout_orders)
    return scored.select("order_id", "was_returned", "risk")


def return_risk_scores(
    spark: SparkSession,
    data_dir: str,
    score_from: date = DEFAULT_SCORE_FROM,
    model_folder: str | None = None,
) -> DataFrame:
    """Score orders with the model saved by ``return_risk_model``, without retraining."""
    layers = open_layers(spark, data_dir)
    model_path = model_folder or _risk_model_path(spark, data_dir)
    order_lines = layers["order_lines"].where(F.col("order_date") >= score_from)
    scored = ReturnRiskModel.load(spark, model_path).score(
        build_order_features(order_lines, layers[PRODUCTS])
    )
    return scored.select("order_id", "risk")


def customer_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    rfm_features = compute_rfm_features(open_layers(spark, data_dir)["sold_orders"])
    return assign_segments(rfm_features, segment_count)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    training: Calendar = DEFAULT_TRAINING_PERIOD,
    horizon: Calendar = DEFAULT_HORIZON,
) -> DataFrame:
    """Return forecast and actual units per category for every day of the horizon."""
    order_lines = open_layers(spark, data_dir)["categorised_lines"]
    return forecast_daily_units(order_lines, training, horizon)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 10, 1), count: int = 10
) -> DataFrame:
    """Recommend each customer's most likely next purchases, based on orders before ``as_of``."""
    layers = open_layers(spark, data_dir)
    prior_order_lines = layers["order_lines"].where(F.col("order_date") < as_of)
    return recommend_products(prior_order_lines, layers[PRODUCTS], count)


def _risk_model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{resolve_artifact_warehouse(spark, data_dir).root}/models/return_risk"
