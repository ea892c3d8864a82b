"""Daily demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.timeline import aggregate_by_calendar_day
from ridelog.schema import BUSINESS, DAY, PERSONAL
from ridelog.scratch import materialize

CATEGORIES = (BUSINESS, PERSONAL)

# Days that deviate from their weekday median by more than this factor are outliers (holidays or events).
# The trend multiplier is clamped to the same range.
_USUAL_FACTOR = 1.5


def forecast_demand(rides: DataFrame, first_day: date, days: int = 31) -> DataFrame:
    """Forecast daily business and personal ride counts starting at ``first_day``, alongside ``actual_rides``.

    Each forecast is the historical median for that weekday, multiplied by a linear trend fitted to the non-outlier
    days. Days with no rides are treated as missing data. Data on or after ``first_day`` never affects the forecast.
    """
    origin = F.lit(first_day.isoformat()).cast("date")
    count_exprs = [
        F.count_if(F.col("categoria") == name).alias(name) for name in CATEGORIES
    ]
    daily_counts = materialize(
        aggregate_by_calendar_day(
            rides.filter(F.col("categoria").isin(*CATEGORIES)), *count_exprs
        )
        .withColumn("offset", F.datediff("date", origin))
        .filter(F.col("offset") < days)
        .unpivot("offset", list(CATEGORIES), "categoria", "actual_rides")
    ).rows
    calendar = rides.sparkSession.range(0, days, numPartitions=1).select(
        F.col("id").cast("int").alias("offset"),
        F.explode(F.lit(list(CATEGORIES))).alias("categoria"),
    )
    trend = F.coalesce(F.col("level") + F.col("growth") * F.col("offset"), F.lit(1.0))
    clamped_trend = F.least(
        F.greatest(trend, F.lit(1 / _USUAL_FACTOR)), F.lit(_USUAL_FACTOR)
    )
    return (
        calendar.withColumn("weekday", F.pmod("offset", 7))
        .join(
            _fit_trend_and_seasonality(daily_counts.filter(F.col("offset") < 0)),
            ["categoria", "weekday"],
            "left",
        )
        .join(daily_counts, ["categoria", "offset"], "left")
        .select(
            F.date_add(origin, "offset").cast("string").alias(DAY),
            "categoria",
            F.coalesce("actual_rides", F.lit(0)).alias("actual_rides"),
            F.coalesce(F.col("typical") * clamped_trend, F.lit(0.0)).alias(
                "forecast_rides"
            ),
        )
    )


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Return the median count (``typical``) per category and weekday, along with the category's linear trend.

    ``level`` is the trend's intercept and ``growth`` is its daily slope.
    """
    category_window = Window.partitionBy("categoria")
    ratio = F.try_divide("actual_rides", "typical")
    inlier_ratio = F.when(ratio.between(1 / _USUAL_FACTOR, _USUAL_FACTOR), ratio)
    return (
        history.withColumn("weekday", F.pmod("offset", 7))
        .repartition("categoria")
        .withColumn(
            "typical",
            F.median("actual_rides").over(Window.partitionBy("categoria", "weekday")),
        )
        .select(
            "categoria",
            "weekday",
            "typical",
            F.regr_intercept(inlier_ratio, "offset")
            .over(category_window)
            .alias("level"),
            F.regr_slope(inlier_ratio, "offset").over(category_window).alias("growth"),
        )
        .distinct()
    )
