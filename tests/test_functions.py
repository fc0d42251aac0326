"""Tests for column expressions against hand-computed values."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, struct

from playtide.functions import links, metrics, months, numbers
from tests.support.spark import AS_OF, create_df, settings

JULY_2025 = datetime.date(2025, 7, 1)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_column_mapping(spark, column_fn, expected, data_type="string"):
    df = create_df(
        spark, f"value {data_type}", [(value,) for value in expected]
    ).repartition(1)
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_strict_and_lenient_month_label_parsing(spark):
    def parse_strict_and_lenient(label):
        year = months.parse_year(label, AS_OF)
        month_num = months.parse_month_num(label, year, AS_OF)
        return struct(months.parse_month_date(label), year, month_num)

    assert_column_mapping(
        spark,
        parse_strict_and_lenient,
        {
            "July 2025": (JULY_2025, 2025, 7),
            "july 2025": (JULY_2025, 2025, 1),
            "July  2025": (JULY_2025, 2025, 7),
            "July 2025": (JULY_2025, 2025, 7),
            "Jul 2025": (None, 2025, 1),
            " July 2025": (None, 2025, 7),
            "July 2025\n": (None, 2025, 7),
            "July 2025 x": (None, 2025, 7),
            "July 25": (None, 25, 7),
            "July  25 ": (None, 25, 7),
            "July +202": (None, 202, 7),
            "July 0000": (None, 0, 7),
            "July 20250": (None, 20250, 7),
            "Last 30 Days*": (None, 2025, 8),
            "last 30 days": (None, 30, 1),
            "July 2e03": (None, None, None),
            "July 20.5": (None, None, None),
            "July é20": (None, None, None),
            "July": (None, None, None),
            "": (None, None, None),
            None: (None, None, None),
        },
    )


def test_calendar_month_and_label(spark):
    assert_column_mapping(
        spark, months.calendar_month, {"2025-07-01": 7, "2025-13-01": None, None: None}
    )
    assert_column_mapping(
        spark, months.month_label, {JULY_2025: "July 2025", None: None}, "date"
    )


def test_parse_count_returns_zero_for_missing_and_null_for_invalid(spark):
    def parse_double_and_bigint(text):
        cell = numbers.clean_cell(text)
        return struct(
            numbers.parse_count(cell, "double"), numbers.parse_count(cell, "bigint")
        )

    invalid_values = ["n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "."]
    invalid_cases = dict.fromkeys(invalid_values, (None, None))
    valid_cases = {
        "": (0, 0),
        "-": (0, 0),
        "1,200": (1200, 1200),
        "-3": (-3, -3),
        "12.0": (12, None),
    }
    assert_column_mapping(
        spark,
        parse_double_and_bigint,
        valid_cases | invalid_cases | {"1" + "0" * 19: (1e19, None)},
    )


def test_format_metric_rounds_half_to_even(spark):
    expected = {
        1234.5: "1,234",
        1235.5: "1,236",
        0.5: "0",
        1418240.51: "1,418,241",
        None: None,
    }
    assert_column_mapping(spark, numbers.format_metric, expected, "double")


def test_app_id_parsing_and_url_building(spark):
    hrefs = {
        "/app/007": 7,
        "/app/x/12": 12,
        "/app/12/": None,
        "/app/-1": None,
        "app/3": None,
    }
    assert_column_mapping(spark, links.id_from_href, hrefs | {f"/app/{2**63}": None})
    assert_column_mapping(
        spark, lambda appid: links.build_page_url(appid, "s"), {7: "s/app/7"}, "long"
    )
    urls = {"s/app/07": 7, "s/app/7?all": None, "t/app/7": None, "s/app/": None}
    assert_column_mapping(spark, lambda url: links.parse_id_from_url(url, "s"), urls)


def test_mape_counts_zero_actual_as_zero_error(spark):
    df = create_df(
        spark, "y double, guess double", [(100, 110), (0, 10), (200, 160), (5, None)]
    )
    scores = df.agg(*metrics.forecast_metrics(col("y"), col("guess"))).first()
    assert tuple(scores) == pytest.approx((20, math.sqrt(600), 10))


def test_near_ties_resolve_to_first_candidate(spark):
    def select_model(error):
        return metrics.first_best({"simple": error, "rich": lit(1.0)})

    assert_column_mapping(
        spark, select_model, {0.5: "simple", 1.00005: "simple", 1.001: "rich"}, "double"
    )
