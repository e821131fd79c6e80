"""Hand-computed test cases for AQI calculation, cleaning steps and row-level features."""

from datetime import datetime

import pytest

from hazecast.functions import air_index, parsing, row_features
from hazecast.operators import cleaning, features
from hazecast.operators.cleaning import CleaningSteps, clean, build_station_series
from hazecast.operators.indexing import add_index, ensure_index
from hazecast.session import create_local_df
from tests import builders
from tests.builders import INF, NAN, assert_close, column, hour


def assert_rule_cases(
    spark, sql_expr: str, cases: dict, input_type: str = "double"
) -> None:
    """Assert that a SQL expression over column ``x`` maps each input to its expected value."""
    input_df = create_local_df(spark, list(enumerate(cases)), f"n int, x {input_type}")
    actual = column(input_df.selectExpr("n", f"{sql_expr} AS y"), "y", "n")
    assert dict(zip(cases, actual)) == cases


def test_sub_index_handles_boundaries_rounding_ties_and_undefined_values(spark):
    boundaries = {0: 0, 12: 50, 12.1: 51, 500.4: 500, 600: 500}
    rounding_ties = {3: 12, 9: 38}
    undefined = dict.fromkeys([-1, None, NAN, INF, 12.05])
    assert_rule_cases(
        spark, air_index.sub_index("PM25", "x"), boundaries | rounding_ties | undefined
    )


@pytest.mark.parametrize("pollutant", air_index.CONCENTRATION_BREAKPOINTS)
def test_sub_index_of_truncated_values_is_monotonic_without_gaps(spark, pollutant):
    concentrations_df = spark.range(210_000).selectExpr("id", "id / 100 AS x")
    index_expr = air_index.sub_index(
        pollutant, air_index.truncate_to_breakpoint_precision(pollutant, "x")
    )
    sub_indices = builders.frame(
        concentrations_df.selectExpr("id", f"{index_expr} AS y"), "id"
    ).y
    assert sub_indices.is_monotonic_increasing
    assert {0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 500} <= set(sub_indices)


def test_truncation_uses_decimal_representation(spark):
    cases = {
        12.05: 12.0,
        35.4: 35.4,
        0.3: 0.3,
        55.49999999999999: 55.4,
        1e300: 1e300,
        None: None,
    }
    assert_rule_cases(
        spark, air_index.truncate_to_breakpoint_precision("pm25", "x"), cases
    )


def test_max_sub_index_determines_aqi_and_dominant_pollutant(spark):
    rows = [
        {"pm25": 25, "pm10": 60, "o3": 70, "no2": 80},
        {"pm25": 12.05, "pm10": 60},
        {"pm25": 12, "pm10": 54},
        {},
    ]
    aqi_df = add_index(builders.readings(spark, rows))
    assert column(aqi_df, "aqi_calculated") == [100, 53, 50, None]
    assert column(aqi_df, "dominant_pollutant") == ["o3", "pm10", "pm25", None]


def test_aqi_uses_only_available_pollutant_columns(spark):
    readings_df = builders.readings(spark, [{"pm25": 25}])
    assert column(add_index(readings_df.select("ts", "pm25")), "aqi_calculated") == [78]
    assert add_index(readings_df.select("ts")).columns == ["ts"]
    assert column(ensure_index(readings_df), "aqi") == [78]


def test_categories_have_inclusive_upper_bounds(spark):
    labels = {
        0: "Good",
        50: "Good",
        50.5: "Moderate",
        301: "Hazardous",
        None: "Unknown",
    }
    assert_rule_cases(spark, air_index.category("x"), labels)
    assert_rule_cases(
        spark,
        air_index.category_feature("x"),
        {0: None, 50: "Good", 150: "Unhealthy_Sensitive"},
    )


def test_wind_sectors(spark):
    cases = {
        0: 0,
        22.499999999999996: 0,
        22.5: 1,
        337.4: 7,
        337.5: 0,
        405: 1,
        -10: 0,
        None: None,
    }
    assert_rule_cases(spark, row_features.wind_sector("x"), cases)


def test_week_starts_on_monday(spark):
    calendar = row_features.calendar_features("x")
    monday = datetime(2024, 1, 1)
    saturday = datetime(2024, 1, 6)
    assert_rule_cases(
        spark, calendar["day_of_week"], {monday: 0, saturday: 5}, "timestamp_ntz"
    )
    assert_rule_cases(
        spark,
        calendar["is_weekend"],
        {monday: 0, saturday: 1, None: None},
        "timestamp_ntz",
    )


def test_estimates_pollutants_for_mild_weather(spark):
    estimates = row_features.estimate_pollutants(
        "TIMESTAMP_NTZ'2024-01-01 06:00'", "NULL", "10"
    )
    assert_close(
        spark.range(1).selectExpr(*estimates.values()).first(), [35, 40.25, 28, 20]
    )


def test_parse_timestamp_accepts_only_well_formed_values(spark):
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:01.000002": datetime(2024, 3, 10, 2, 30, 1, 2),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T24:00",
        "2024-01-01T10:00Z",
        "2024-01-01\n",
    ]
    invalid += [
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.1234567",
        "0000-01-01",
        "now",
        "",
    ]
    assert_rule_cases(
        spark, parsing.parse_timestamp("x"), valid | dict.fromkeys(invalid), "string"
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "-7.": -7.0, "1.02e+01": 10.2}
    invalid = [
        "nan",
        "Infinity",
        "1e999",
        "3,5",
        "12 µg",
        "1d",
        "0x1p3",
        "１２",
        "\t1",
        ".",
        "",
    ]
    assert_rule_cases(
        spark, parsing.parse_number("x"), valid | dict.fromkeys(invalid), "string"
    )


def test_drops_measure_only_when_more_than_half_missing(spark):
    rows = [{"pm25": 1, "pm10": 1}, {"pm25": -999, "pm10": NAN}, {}, {}]
    result_df = cleaning.drop_sparse_measures(builders.readings(spark, rows))
    assert result_df.columns == ["ingest_seq", "station_id", "ts", "source", "pm25"]


@pytest.mark.parametrize(
    ("steps", "pm25"),
    [
        (CleaningSteps(), [10.1, 20, 29.9]),
        (CleaningSteps(cap_extremes=None), [10, 20, 30]),
        (CleaningSteps(cap_extremes=None, fill_gaps=None), [10, None, 30]),
        (CleaningSteps(cap_extremes=None, fill_gaps="drop"), [10, 30]),
        (CleaningSteps(cap_extremes=None, check_ranges=False), [10, 900, 30]),
        (CleaningSteps(cap_extremes=None, dedupe=False), [10, 8, 6, 30]),
        (CleaningSteps(cap_extremes=None, drop_sparse=False), [10, 20, 30]),
    ],
)
def test_each_cleaning_step_can_be_disabled(spark, steps, pm25):
    rows = [
        {"pm25": 10, "co": 1},
        {"pm25": 900},
        {"pm25": 6},
        {"pm25": 30, "ts": hour(2)},
    ]
    cleaned = clean(builders.readings(spark, rows), steps)
    actual = builders.frame(cleaned.series.rows(), "ingest_seq")
    assert_close(actual.pm25, pm25)
    assert actual.co.isna().all() == steps.drop_sparse
    report = cleaned.report(len(actual))
    assert (report.rows_before, report.rows_after) == (4, len(pm25))
    assert (report.columns_before, report.columns_after) == (
        15,
        5 if steps.drop_sparse else 15,
    )


def test_adds_features_only_when_input_columns_exist(spark):
    store_df = builders.stored_features(spark, [{"aqi": 1, "pm25": 2, "pm10": 4}])

    def get_added_columns(columns, **options) -> set[str]:
        series = build_station_series(store_df, columns)
        (row,) = features.add_features(series, **options).rows().collect()
        return set(row.asDict()) - set(series.columns)

    all_inputs = [*builders.STORED_MEASURES, "aqi"]
    assert len(get_added_columns(all_inputs)) == 90
    assert get_added_columns(all_inputs, target_days=0) == {
        *features.NUMERIC_FEATURES,
        "aqi_category",
    }
    assert get_added_columns(["pm25", "pm10"]) == {
        *row_features.CALENDAR_FEATURES,
        "pm25_pm10_ratio",
    }
