"""Tests for cleaning rules, data quality checks and summaries against hand-computed results."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.operators.cleaning import (
    add_day_key,
    apply_transforms,
    lowercase_values,
    lowercase_column_names,
    with_reject_reason,
)
from ridelog.operators.quality import (
    has_no_nulls,
    find_missing_columns,
    require_columns,
)
from ridelog.operators.summary import (
    Labels,
    daily_summary,
    place_summary,
    repaired_daily_summary,
    text_order_daily_summary,
)
from ridelog.schema import GOLD_SCHEMA, RIDE_COLUMNS
from tests.compare import to_multiset
from tests.samples import make_silver_df, make_bronze_df, ride

SINGLE_DAY_RIDES = [
    ride("05-06-2024 08:00", "9", "Negocio", "REUNIÃO"),
    ride("05-06-2024 09", "48", "NEGOCIO", ""),
    ride("05-06-2024 10:00", "100", "Pessoal", None),
    ride("05-06-2024 11:00", "3,0 km", "Negócio ", "Reuniao"),
    ride("05-06-2024 12:00", None),
]


def test_cleaning_keeps_empty_strings_and_duplicates(spark):
    valid_ride = ride("", "", "NEGÓCIO ", None)
    rows = [
        valid_ride,
        valid_ride,
        ride(None),
        ride("05-06-2024 08:00", None),
        ride("05-06-2024 08:00", category=None),
    ]
    assert to_multiset(make_silver_df(spark, rows)) == {
        (*ride("", "", "negócio ", None), "--"): 2
    }


def test_transforms_apply_in_order_and_preserve_other_columns(spark):
    def append_suffix(df):
        return df.withColumn("categoria", F.concat("categoria", F.lit("X")))

    result = apply_transforms(
        make_bronze_df(spark, SINGLE_DAY_RIDES[:1]),
        [lowercase_values("categoria"), append_suffix, add_day_key()],
    )
    assert to_multiset(result) == to_multiset(
        [(*ride("05-06-2024 08:00", "9", "negocioX", "REUNIÃO"), "2024-05-06")]
    )


def test_column_names_must_be_lowercased_before_validation(spark):
    uppercase_df = make_bronze_df(spark, []).toDF(
        *[name.upper() for name in RIDE_COLUMNS]
    )
    assert find_missing_columns(uppercase_df) == [
        "data_inicio",
        "categoria",
        "distancia",
        "proposito",
    ]
    assert require_columns(lowercase_column_names(uppercase_df)).columns == list(
        RIDE_COLUMNS
    )
    with pytest.raises(ValidationError, match="distancia, proposito"):
        require_columns(make_bronze_df(spark, []).drop("proposito", "distancia"))
    with pytest.raises(ValidationError, match="letter case"):
        lowercase_column_names(spark.range(1).select("id", F.col("id").alias("ID")))


def test_has_no_nulls(spark):
    assert has_no_nulls(make_bronze_df(spark, SINGLE_DAY_RIDES[:-1]))
    assert not has_no_nulls(make_bronze_df(spark, SINGLE_DAY_RIDES))


def test_strict_cleaning_reports_first_reject_reason(spark):
    rows = [
        ride("abc", None),
        ride("abc", "x"),
        ride("05-06-2024 08", "-1"),
        ride("05-06-2024 08", "0"),
    ]
    assert to_multiset(
        with_reject_reason(make_bronze_df(spark, rows)).select(
            "categoria", "dt_refe", "reject_reason"
        )
    ) == to_multiset(
        [
            ("Negocio", None, "missing_value"),
            ("Negocio", None, "bad_start"),
            ("Negocio", None, "bad_distance"),
            ("negocio", "2024-05-06", None),
        ]
    )


@pytest.mark.parametrize(
    ("summarize", "measures"),
    [
        (daily_summary, (4, 2, 1, 100, 9, Decimal("52.33"), 1, 2)),
        (text_order_daily_summary, (4, 2, 1, 9, 100, Decimal("52.33"), 1, 2)),
        (repaired_daily_summary, (4, 3, 1, 100, 3, 40, 2, 1)),
    ],
)
def test_summaries(spark, summarize, measures):
    result = summarize(make_silver_df(spark, SINGLE_DAY_RIDES))
    assert result.schema.simpleString() == GOLD_SCHEMA.simpleString()
    assert result.collect() == [("2024-05-06", *measures)]


def test_summary_distances_match_exact_arithmetic_regardless_of_grouping(spark):
    rng = random.Random(3)
    distances_by_day = {}
    for day in range(10, 29):
        choices = [
            Decimal(rng.randint(-(10 ** (day - 8)), 10 ** (day - 8))).scaleb(-6)
            for _ in range(4)
        ]
        distances_by_day[day] = rng.choices(choices, k=rng.randint(1, 12))
    rides_df = make_silver_df(
        spark,
        [
            ride(f"05-{day}-2024", str(value))
            for day, values in distances_by_day.items()
            for value in values
        ],
    )

    def compute_rounded_stats(values: list[Decimal]) -> list[Decimal]:
        exact = (max(values), min(values), sum(values) / len(values))
        return [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in exact]

    expected = to_multiset(
        (f"2024-05-{day}", *compute_rounded_stats(values))
        for day, values in distances_by_day.items()
    )
    for summary_df in (daily_summary(rides_df), place_summary(rides_df.repartition(5))):
        assert (
            to_multiset(
                summary_df.select(
                    "dt_refe", "vl_max_dist", "vl_min_dist", "vl_avg_dist"
                )
            )
            == expected
        )


def test_summary_counts_custom_labels(spark):
    row = daily_summary(
        make_silver_df(spark, SINGLE_DAY_RIDES), labels=Labels("pessoal", "negocio", "")
    ).first()
    assert (row.qt_corr_neg, row.qt_corr_pess, row.qt_corr_reuni) == (1, 2, 1)


def test_count_overflow_raises(spark):
    with pytest.raises(PySparkException, match="does not fit tinyint"):
        daily_summary(
            make_silver_df(spark, SINGLE_DAY_RIDES * 40), count_type="tinyint"
        ).collect()
