"""Usage metrics: ride purposes, hourly demand, duration, speed and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.dates import MINUTES_PER_DAY, iso_weekday, month_key
from ridelog.operators.parsing import with_distance, with_duration, with_start_time
from ridelog.operators.skew import join_lookup
from ridelog.schema import BUSINESS, DAY, MEETING, PERSONAL
from ridelog.scratch import materialize


def purpose_shares(rides: DataFrame) -> DataFrame:
    """Compute each purpose's ride count, share and total distance per month and category. Null means undeclared.

    Purposes are free text with unbounded cardinality, so group totals are joined back instead of using a window.
    """
    group_keys = ["month_key", "categoria"]
    purpose_totals = materialize(
        with_distance(rides)
        .groupBy(month_key("data_inicio").alias("month_key"), "categoria", "proposito")
        .agg(F.count("*").alias("rides"), F.sum("distance").alias("total_distance"))
    ).rows
    group_totals = materialize(
        purpose_totals.groupBy(*group_keys).agg(F.sum("rides").alias("all_rides"))
    )
    return join_lookup(purpose_totals, group_totals, group_keys).select(
        *group_keys,
        "proposito",
        "rides",
        (F.col("rides") / F.col("all_rides")).alias("share"),
        "total_distance"
    )


def hour_of_week_demand(rides: DataFrame) -> DataFrame:
    """Count rides by start time for each of the week's 168 hours, excluding rides without a valid start time."""
    counts = (
        with_start_time(rides)
        .groupBy(
            iso_weekday("started_at").alias("iso_weekday"),
            F.hour("started_at").alias("start_hour"),
        )
        .agg(
            F.count("*").alias("rides"),
            F.count_if(F.col("categoria") == BUSINESS).alias("business_rides"),
            F.count_if(F.col("categoria") == PERSONAL).alias("personal_rides"),
            F.count_if(F.col("proposito") == MEETING).alias("meeting_rides"),
        )
    )
    hour_spine = rides.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (F.col("id") / 24 + 1).cast("int").alias("iso_weekday"),
        F.pmod("id", 24).cast("int").alias("start_hour"),
    )
    return hour_spine.join(counts, ["iso_weekday", "start_hour"], "left").fillna(0)


def duration_and_speed(rides: DataFrame) -> DataFrame:
    """Compute daily duration statistics for rides with valid times, and the speed of those with a positive distance."""
    has_speed = F.col("minutes").isNotNull() & (F.col("distance") > 0)
    total_distance = F.sum(F.when(has_speed, F.col("distance")))
    total_minutes = F.sum(F.when(has_speed, F.col("minutes")))
    return (
        with_distance(with_duration(rides))
        .groupBy(DAY)
        .agg(
            F.count("minutes").alias("timed_rides"),
            F.count_if(F.col("minutes").isNull()).alias("untimed_rides"),
            F.avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
            (total_distance.cast("double") * 60 / total_minutes).alias(
                "distance_per_hour"
            ),
        )
    )


def peak_concurrency(rides: DataFrame) -> DataFrame:
    """Find each day's peak number of concurrent rides and the first minute it was reached.

    Each ride emits a +1 event at its start and a -1 event at its end; a ride that crosses midnight restarts on the next
    day. These deltas are summed per minute before the shuffle, so a day's running total has at most 1,440 rows.
    """
    intervals = with_duration(rides).select(
        F.to_date("started_at").alias("date"),
        (F.hour("started_at") * 60 + F.minute("started_at")).alias("start"),
        "minutes",
    )
    start_date = F.col("date")
    next_date = F.date_add("date", 1)
    end_minute = F.col("start") + F.col("minutes")

    def build_event(
        condition: Column, day: Column, minute: Column, delta: int
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                day.alias("calendar_day"),
                minute.alias("minute"),
                F.lit(delta).alias("change"),
            ),
        )

    events = F.array(
        build_event(end_minute.isNotNull(), start_date, F.col("start"), 1),
        build_event(end_minute < MINUTES_PER_DAY, start_date, end_minute, -1),
        build_event(end_minute > MINUTES_PER_DAY, next_date, F.lit(0), 1),
        build_event(
            end_minute > MINUTES_PER_DAY, next_date, end_minute - MINUTES_PER_DAY, -1
        ),
    )
    concurrency = (
        intervals.select(F.inline(events))
        .filter(F.col("change").isNotNull())
        .groupBy("calendar_day", "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "rides",
            F.sum("change").over(Window.partitionBy("calendar_day").orderBy("minute")),
        )
    )
    peak_minute = F.min_by("minute", F.struct(-F.col("rides"), "minute"))
    return concurrency.groupBy("calendar_day").agg(
        F.max("rides").alias("peak_rides"),
        (
            F.col("calendar_day").cast("timestamp_ntz")
            + F.make_dt_interval(mins=peak_minute)
        ).alias("peak_at"),
    )
