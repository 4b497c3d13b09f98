"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import money_sum
from starloom.storage.scratch import pin

RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def compute_rfm_features(sold_orders: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and revenue, ignoring undated orders.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    customer_stats = pin(
        sold_orders.where(F.isnotnull("order_date"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            money_sum("order_total").alias("revenue"),
        )
    )
    reference_date = customer_stats.agg(F.max("last_order")).scalar()
    with_recency = customer_stats.withColumn(
        "recency_days", F.datediff(reference_date, "last_order")
    )
    return with_recency.select("customer_id", *RFM_COLUMNS)


def assign_segments(
    rfm_features: DataFrame, segment_count: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on log-transformed, standardised RFM features.

    The log transform prevents a few high-spending outliers from forming their own clusters.
    """
    if rfm_features.isEmpty():
        return rfm_features.withColumn("segment", F.lit(0))
    log_features = rfm_features.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_COLUMNS)))
    )
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    kmeans = KMeans(
        k=segment_count, predictionCol="segment", maxIter=100, tol=0.005, seed=seed
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(log_features)
    return model.transform(log_features).select(*rfm_features.columns, "segment")
