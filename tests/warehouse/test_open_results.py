"""Check that jobs with nondeterministic or approximate results stay within their guaranteed bounds."""

from collections import Counter, defaultdict

import pytest

from tableferry.warehouse import inspections, sharding, table_copies
from tableferry.warehouse.tables_sql import (
    REPLICA_WITH_PARTITION_NAMES,
    TRADES_WITH_PARTITION_NAMES,
)
from tests.helpers import to_multiset, connect_duckdb


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def ask(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: connection.execute(sql).fetchall()


def test_capped_copy_returns_matching_rows_up_to_cap(spark, data_dir, ask):
    columns = "trade_id, business_date, source_code, currency, amount"
    matching_rows = Counter(ask(f"SELECT {columns} FROM trades WHERE currency = 'USD'"))
    copied_rows = to_multiset(table_copies.copy_capped(spark, data_dir))
    assert copied_rows <= matching_rows
    assert copied_rows.total() == min(1000, matching_rows.total())


def test_hash_buckets_are_complete_consistent_and_balanced(spark, data_dir, ask):
    copied_rows = table_copies.copy_hash_buckets(spark, data_dir).collect()
    accounts = ask("SELECT account_id, customer_code, account_name FROM accounts")
    assert Counter(row[:3] for row in copied_rows) == Counter(accounts)
    buckets_by_key = defaultdict(set)
    for row in copied_rows:
        buckets_by_key[(row.customer_code or "") + (row.account_name or "")].add(
            row.bucket_no
        )
    assert all(
        len(buckets) == 1 and buckets <= {0, 1, 2}
        for buckets in buckets_by_key.values()
    )
    if len(buckets_by_key) >= 1000:
        key_counts = Counter(min(buckets) for buckets in buckets_by_key.values())
        assert all(
            0.25 <= key_counts[bucket] / len(buckets_by_key) <= 0.42
            for bucket in range(3)
        )


def test_approximate_shard_bounds_are_within_rank_error_tolerance(spark, data_dir, ask):
    trade_ids = [row[0] for row in ask("SELECT trade_id FROM trades")]
    bounds = sorted(sharding.shard_bounds_approx(spark, data_dir).collect())
    assert [row.cut_no for row in bounds] == list(range(1, 20))
    assert [row.cut_id for row in bounds] == sorted(row.cut_id for row in bounds)
    for bound_no, bound in bounds:
        assert bound in trade_ids
        assert (
            sum(key < bound for key in trade_ids)
            <= (bound_no / 20 + 0.001) * len(trade_ids) + 1
        )
        assert (
            sum(key <= bound for key in trade_ids)
            >= (bound_no / 20 - 0.001) * len(trade_ids) - 1
        )


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir, ask):
    exact_counts = [
        {
            name or "ALL": counts
            for name, *counts in ask(
                f"SELECT partition_name, count(*), count(DISTINCT trade_id) FROM {table_sql} "
                "GROUP BY ROLLUP (partition_name)"
            )
        }
        for table_sql in (TRADES_WITH_PARTITION_NAMES, REPLICA_WITH_PARTITION_NAMES)
    ]
    reconciliation = inspections.reconcile_keys_approx(spark, data_dir).collect()
    assert sorted(row.partition_name for row in reconciliation) == sorted(
        exact_counts[0] | exact_counts[1]
    )
    for row in reconciliation:
        for prefix, counts_by_partition in zip(("source", "target"), exact_counts):
            row_count, distinct_count = counts_by_partition.get(
                row.partition_name, (0, 0)
            )
            assert row[f"{prefix}_rows"] == row_count
            assert abs(row[f"{prefix}_ids"] - distinct_count) <= (
                max(2, 0.05 * distinct_count) if row_count else 0
            )


def test_volume_forecast_error_is_comparable_to_weekday_mean_baseline(
    spark, data_dir, ask
):
    count_rows = ask(
        "SELECT source_code, business_date, count(*) FROM trades GROUP BY ALL"
    )
    daily_counts = {(feed, day): row_count for feed, day, row_count in count_rows}
    weekday_means = Counter()
    for (feed, day), row_count in daily_counts.items():
        if (day.year, day.month) != (2024, 12):
            weekday_means[feed, day.weekday()] += row_count / 61

    forecast = inspections.expected_load_volumes(spark, data_dir).collect()
    assert len(forecast) == 31 * len({feed for feed, _ in weekday_means})
    forecast_error = baseline_error = 0
    for feed, day, actual, expected, is_short in forecast:
        assert actual == daily_counts.get((feed, day), 0)
        assert is_short == (expected >= 10 and actual < expected / 2)
        forecast_error += abs(actual - expected)
        baseline_error += abs(actual - weekday_means[feed, day.weekday()])
    assert forecast_error <= 1.2 * baseline_error
