"""Daily time series of rides. Day keys that are not valid dates are dropped.

Rides are aggregated to one row per day before any window function, so window sizes are bounded by the number of days
rather than by data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.dates import parse_day_key, iso_weekday
from ridelog.operators.parsing import with_column_evaluated_once
from ridelog.schema import BUSINESS, DAY, MEETING


def aggregate_by_calendar_day(rides: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per valid day with its key, ``date``, ride count (``qt_corr``) and any additional aggregates."""
    daily_counts = rides.groupBy(DAY).agg(F.count("*").alias("qt_corr"), *aggregates)
    return with_column_evaluated_once(daily_counts, "date", parse_day_key(DAY)).filter(
        F.col("date").isNotNull()
    )


def calendar_gaps(rides: DataFrame) -> DataFrame:
    """Find each range of missing dates between two days that have rides. Also accepts summary rows."""
    days = aggregate_by_calendar_day(rides).select("date", F.year("date").alias("year"))
    yearly_first_dates = (
        days.groupBy("year")
        .agg(F.min("date").alias("first"))
        .agg(F.collect_list("first"))
        .scalar()
    )
    next_in_year = F.lead("date").over(Window.partitionBy("year").orderBy("date"))
    next_in_later_year = F.array_min(
        F.filter("year_openers", lambda first_date: first_date > F.col("date"))
    )
    return (
        days.withColumns(
            {"next_in_year": next_in_year, "year_openers": yearly_first_dates}
        )
        .withColumn("next_date", F.coalesce("next_in_year", next_in_later_year))
        .select(
            F.date_add("date", 1).alias("first_missing"),
            F.date_sub("next_date", 1).alias("last_missing"),
            (F.datediff("next_date", "date") - 1).alias("days_missing"),
        )
        .filter(F.col("days_missing") > 0)
    )


def daily_features(rides: DataFrame) -> DataFrame:
    """Build daily model features without look-ahead: counts, shares, lags, a trailing mean and a month-to-date total.

    Each day's count is exploded onto the following seven days, which avoids an unpartitioned window.
    """
    daily_counts = aggregate_by_calendar_day(
        rides,
        F.count_if(F.col("categoria") == BUSINESS).alias("business"),
        F.count_if(F.col("proposito") == MEETING).alias("meetings"),
    )

    def sum_over_lags(column: str, min_lag: int, max_lag: int) -> Column:
        return F.sum(
            F.when(F.col("age").between(min_lag, max_lag), F.col(column)).otherwise(0)
        )

    lag_features = (
        daily_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            sum_over_lags("qt_corr", 0, 0).alias("qt_corr"),
            sum_over_lags("business", 0, 0).alias("business"),
            sum_over_lags("meetings", 0, 0).alias("meetings"),
            sum_over_lags("qt_corr", 1, 1).alias("rides_day_before"),
            sum_over_lags("qt_corr", 7, 7).alias("rides_week_before"),
            (sum_over_lags("qt_corr", 1, 7) / 7).alias("mean_7_days_before"),
        )
    )
    month_window = Window.partitionBy(F.trunc("date", "month")).orderBy("date")
    return lag_features.filter(F.col("qt_corr") > 0).select(
        F.col("date").cast("string").alias(DAY),
        iso_weekday("date").alias("iso_weekday"),
        "qt_corr",
        (F.col("business") / F.col("qt_corr")).alias("business_share"),
        (F.col("meetings") / F.col("qt_corr")).alias("meeting_share"),
        "rides_day_before",
        "rides_week_before",
        "mean_7_days_before",
        F.sum("qt_corr").over(month_window).alias("month_to_date"),
    )


def unusual_days(rides: DataFrame, spreads: float = 5) -> DataFrame:
    """Classify each day's ride count as ``high``, ``low`` or ``usual`` for its weekday.

    Uses the weekday's median count and median absolute deviation (MAD), both of which are robust to outliers. A day is
    an outlier if its count is more than ``spreads`` MADs from the median.
    """
    weekday_window = Window.partitionBy("weekday")
    deviation = F.col("qt_corr") - F.col("weekday_median")
    threshold = F.col("weekday_spread") * spreads
    label = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("usual")
    )
    return (
        aggregate_by_calendar_day(rides)
        .withColumn("weekday", iso_weekday("date"))
        .withColumn("weekday_median", F.median("qt_corr").over(weekday_window))
        .withColumn("weekday_spread", F.median(F.abs(deviation)).over(weekday_window))
        .select(
            DAY, "qt_corr", "weekday_median", "weekday_spread", label.alias("verdict")
        )
    )
