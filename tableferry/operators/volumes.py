"""Forecast daily row counts per feed to detect low-volume loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.frames import column

# Flag a load if at least this many rows were expected and less than this fraction arrived.
MIN_EXPECTED_ROWS = 10
LOW_VOLUME_RATIO = 0.5

MONTH_END_DAYS = 2
RECENT_DAYS = 56

# Added to a correction factor's numerator and denominator to keep it near 1 for sparse feeds.
_DAMPING_ROWS = 30


def forecast_daily_rows(
    df: DataFrame,
    feed: str,
    day: str,
    *,
    learn_from: date,
    check_from: date,
    check_to: date,
) -> DataFrame:
    """Forecast each feed's daily row count from ``check_from`` to ``check_to``.

    The training period runs from ``learn_from`` to the day before ``check_from``. The forecast is
    the feed's day-of-week mean, adjusted for month-end peaks and then for its volume over the last
    eight weeks. Returns the feed, the day, ``actual_rows``, ``expected_rows`` and ``is_short``, for
    feeds that have training data.

    Rows are aggregated to daily counts first, so a window holds at most one row per calendar day.
    """
    if not learn_from < check_from <= check_to:
        raise OptionError("the days to learn from must come before the days to check")
    is_training = F.col("day") < F.lit(check_from)
    is_recent = is_training & (
        F.col("day") >= F.lit(check_from - timedelta(days=RECENT_DAYS))
    )
    is_month_end = F.datediff(F.last_day("day"), "day") < MONTH_END_DAYS
    feed_window = Window.partitionBy("feed")
    training_count = F.when(is_training, F.col("actual_rows"))
    weekday_mean = F.avg(training_count).over(
        Window.partitionBy("feed", F.dayofweek("day"))
    )
    expected = F.col("expected_rows")
    return (
        _count_daily_rows(df, feed, day, learn_from, check_to)
        .withColumn("usual", F.avg(training_count).over(feed_window))
        .withColumn("expected_rows", F.coalesce(weekday_mean, "usual"))
        .withColumn(
            "expected_rows",
            _correct_forecast_bias(
                is_training, Window.partitionBy("feed", is_month_end)
            ),
        )
        .withColumn("expected_rows", _correct_forecast_bias(is_recent, feed_window))
        .where(~is_training & (F.col("usual") > 0))
        .select(
            F.col("feed").alias(feed),
            F.col("day").alias(day),
            "actual_rows",
            expected,
            (
                (expected >= MIN_EXPECTED_ROWS)
                & (F.col("actual_rows") < expected * LOW_VOLUME_RATIO)
            ).alias("is_short"),
        )
    )


def _count_daily_rows(
    df: DataFrame, feed: str, day: str, start_date: date, end_date: date
) -> DataFrame:
    """Count rows per feed and day over a date range, filling missing days with 0."""
    counts_df = (
        df.select(column(feed).alias("feed"), column(day).cast("date").alias("loaded"))
        .where(F.col("loaded").between(start_date, end_date))
        .groupBy("feed", "loaded")
        .count()
    )
    window = Window.partitionBy("feed").orderBy("loaded")
    fill_start = F.when(F.row_number().over(window) == 1, F.lit(start_date)).otherwise(
        F.col("loaded")
    )
    fill_end = F.coalesce(F.date_sub(F.lead("loaded").over(window), 1), F.lit(end_date))
    actual = F.when(F.col("day") == F.col("loaded"), F.col("count")).otherwise(0)
    return (
        counts_df.withColumn("days", F.sequence(fill_start, fill_end))
        .withColumn("day", F.explode("days"))
        .select("feed", "day", actual.alias("actual_rows"))
    )


def _correct_forecast_bias(day_filter: Column, window: WindowSpec) -> Column:
    """Scale the forecast by the smoothed actual-to-predicted ratio on ``day_filter`` days."""
    # Sum as decimals so that the result does not depend on row order.
    predicted = F.col("expected_rows").cast("decimal(28,6)")
    actual_sum, predicted_sum = (
        F.sum(F.when(day_filter, value).otherwise(0)).over(window).cast("double")
        + _DAMPING_ROWS
        for value in (F.col("actual_rows"), predicted)
    )
    return F.col("expected_rows") * actual_sum / predicted_sum
