"""Forecast each category's daily units using a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.gold import Calendar

_MIN_TRAINING_DAYS = 8


def forecast_daily_units(
    order_lines: DataFrame, training: Calendar, horizon: Calendar
) -> DataFrame:
    """Fit on categorised order lines in ``training`` and forecast every day of ``horizon``.

    Uses ordinary least squares over all training days, including those without sales. The
    closed-form solution fits all categories at once: the slope comes from the covariance of units
    and time within each weekday, and each weekday's line passes through its means. ``actual_units``
    holds the units sold on each forecast day. Categories with no training sales are excluded.
    """
    if len(training) < _MIN_TRAINING_DAYS:
        raise ValueError(
            f"a trend and seven levels need {_MIN_TRAINING_DAYS} days of training"
        )
    period = Calendar(
        min(training.first_day, horizon.first_day),
        max(training.last_day, horizon.last_day),
    )
    is_training = training.covers("day")
    epoch_day = F.unix_date("day")
    units = F.col("units")
    # These window partitions are bounded: each category has one row per calendar day.
    category_window = Window.partitionBy("category_name")
    weekday_window = Window.partitionBy("category_name", F.weekday("day"))
    centred = _aggregate_daily_units(order_lines, period).withColumns(
        {
            "level": F.avg(F.when(is_training, units)).over(weekday_window),
            "offset": epoch_day
            - F.avg(F.when(is_training, epoch_day)).over(weekday_window),
        }
    )
    training_offset = F.when(is_training, F.col("offset"))
    slope = F.sum(training_offset * units).over(category_window) / F.sum(
        training_offset**2
    ).over(category_window)
    fitted = centred.withColumns(
        {"slope": slope, "has_history": F.max("level").over(category_window) > 0}
    )
    return fitted.where(F.col("has_history") & horizon.covers("day")).select(
        "category_name",
        F.col("day").alias("forecast_date"),
        (F.col("level") + F.col("slope") * F.col("offset")).alias("forecast_units"),
        units.alias("actual_units"),
    )


def _aggregate_daily_units(order_lines: DataFrame, period: Calendar) -> DataFrame:
    """Sum units per category for every ``day`` in the period, zero-filling days without sales."""
    sales = (
        order_lines.where(period.covers("order_date"))
        .groupBy("category_name", "order_date")
        .agg(F.sum("qty").alias("units"))
        .groupBy("category_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order_date", "units"))).alias(
                "by_day"
            )
        )
    )
    date_spine = F.explode(F.sequence(F.lit(period.first_day), F.lit(period.last_day)))
    return sales.withColumn("day", date_spine).select(
        "category_name",
        "day",
        F.zeroifnull(F.try_element_at("by_day", "day")).alias("units"),
    )
