from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftgauge.functions import dates, names


def values(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


@pytest.mark.parametrize(
    ("day", "parts"),
    [
        (date(2024, 1, 1), (1, 1, 1, 1)),
        (date(2024, 12, 30), (1, 1, 12, 4)),
        (date(2021, 1, 3), (7, 53, 1, 1)),
    ],
)
def test_calendar_follows_iso_weeks(spark, day, parts):
    row = values(spark, *dates.calendar_columns(F.lit(day)))
    assert row == (dates.date_to_id(day), day, *parts)


def test_date_ids_round_trip(spark):
    date_col = F.date_add(F.lit(date(1990, 1, 1)), F.col("id").cast("int"))
    assert (
        spark.range(20_000)
        .filter(dates.full_date(dates.to_date_id(date_col)) != date_col)
        .isEmpty()
    )
    assert dates.day_of(20240229) == date(2024, 2, 29)


def test_parses_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2023-05",
        "2023-5-01",
        "2023-05-01T08:00",
        "0000-01-01",
    ]
    parsed = values(
        spark, *[dates.parse_iso_date(F.lit(text)) for text in date_strings]
    )
    assert parsed == (date(2024, 2, 29), None, None, None, None, None)


def test_second_boundary_count_differs_from_elapsed_seconds(spark):
    start = dates.timestamp_ntz_literal(datetime(2024, 1, 1, 0, 0, 0, 900_000))
    end = dates.timestamp_ntz_literal(datetime(2024, 1, 1, 0, 0, 1, 100_000))
    boundary_count, elapsed_seconds = values(
        spark,
        dates.second_boundaries_between(start, end),
        dates.seconds_between(start, end),
    )
    assert (boundary_count, float(elapsed_seconds)) == (1, 0.2)


def test_landing_path_round_trips_folder_and_date(spark):
    day = date(2024, 3, 15)
    path = names.landing_path(
        names.channel_folder(F.lit("Issue Resolution")), F.lit(day)
    )
    assert values(spark, path, names.path_folder(path), names.path_date(path)) == (
        "issue_resolution/2024-03-15.csv",
        "issue_resolution",
        day,
    )


def test_path_date_is_null_for_invalid_paths(spark):
    paths = [
        "call/2024-02-30.csv",
        "call/old/2024-03-15.csv",
        "call/2024-03-15.csv\n",
        "a.csv",
    ]
    assert set(values(spark, *[names.path_date(F.lit(path)) for path in paths])) == {
        None
    }
