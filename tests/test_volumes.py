from datetime import date, timedelta

import pytest

from tableferry.operators.volumes import forecast_daily_rows
from tests.helpers import create_df

PERIODS = {
    "learn_from": date(2024, 1, 1),
    "check_from": date(2024, 7, 1),
    "check_to": date(2024, 7, 31),
}
HISTORY_DATES = [date(2024, 1, 1) + timedelta(offset) for offset in range(182)]


def usual(day: date) -> int:
    """Return the baseline row count: 0 on weekends, 80 on a month's last two days, otherwise 40."""
    return (
        0
        if day.weekday() > 4
        else 80 if (day + timedelta(2)).month != day.month else 40
    )


def predict_volumes(spark, july_rows: list[tuple[str, date]]) -> dict:
    rows = [
        ("steady", day) for day in HISTORY_DATES for _ in range(usual(day))
    ] + july_rows
    forecast_df = forecast_daily_rows(
        create_df(spark, "f STRING, d DATE", rows), "f", "d", **PERIODS
    )
    return {(row.f, row.d): row for row in forecast_df.collect()}


def test_forecast_learns_weekday_and_month_end_seasonality(spark):
    forecast = predict_volumes(spark, [])
    assert len(forecast) == 31
    for (_, day), row in forecast.items():
        assert row.expected_rows == pytest.approx(usual(day), rel=0.15)
        assert row.is_short == (day.weekday() <= 4)


def test_evaluation_period_does_not_leak_into_forecast(spark):
    monday = date(2024, 7, 8)
    baseline = predict_volumes(spark, [])
    with_spike = predict_volumes(spark, [("steady", monday), ("new", monday)] * 500)
    assert {key: row.expected_rows for key, row in with_spike.items()} == {
        key: row.expected_rows for key, row in baseline.items()
    }
    assert (
        with_spike["steady", monday].actual_rows,
        with_spike["steady", monday].is_short,
    ) == (500, False)
