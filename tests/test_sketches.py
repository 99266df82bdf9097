"""Tests that each approximate query is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from orderlake.operators.recency import RECENCY_DAYS
from orderlake.periods import REPORTING_SPAN
from orderlake.sketches import queries
from orderlake.sketches.estimates import QUANTILES
from tests.checks import fetch_sql_rows


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, test_data, folders) -> str:
    return (folders | {"large": str(test_data / "sf0.1")})[request.param]


def test_approx_active_customers(spark, data_dir):
    customers_by_day = defaultdict(set)
    for day, customer in fetch_sql_rows(
        "SELECT DISTINCT ordered_on, customer_id FROM landed", data_dir
    ):
        customers_by_day[day] |= {customer} - {None}

    rows = queries.approx_active_customers(spark, data_dir).collect()
    assert len({row.calendar_date for row in rows}) == len(rows) == REPORTING_SPAN.days
    for day, *estimates in rows:
        for window_days, estimate in zip(RECENCY_DAYS, estimates):
            exact = len(
                set().union(
                    *[
                        customers_by_day[day - timedelta(n)]
                        for n in range(window_days + 1)
                    ]
                )
            )
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_amount_quantiles(spark, data_dir):
    sql = (
        "SELECT sub_category, list(amount) FROM lines WHERE amount NOT NULL GROUP BY 1"
    )
    amounts_by_group = {
        group: sorted(amounts) for group, amounts in fetch_sql_rows(sql, data_dir)
    }

    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for group, size, *estimates in rows:
        amounts = amounts_by_group[group]
        assert size == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / size <= quantile + 0.005
                and upper_rank / size >= quantile - 0.005
            )


def test_approx_heavy_keys(spark, data_dir):
    [(total_rows,)] = fetch_sql_rows("SELECT count(*) FROM order_lines", data_dir)
    exact_counts = {
        (field, value): count
        for field in queries.KEY_FIELDS
        for value, count in fetch_sql_rows(
            f"SELECT {field}, count(*) FROM landed GROUP BY 1", data_dir
        )
        if value is not None
    }
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * total_rows


def test_approx_sales_delta(spark, data_dir):
    def count_by_month(source: str) -> dict:
        counts = fetch_sql_rows(
            f"SELECT year, month, count(*) FROM {source} GROUP BY ALL", data_dir
        )
        return {row[:2]: row[2] for row in counts}

    new_header_counts = count_by_month("(FROM headers EXCEPT FROM stored_headers)")
    rows = queries.approx_sales_delta(spark, data_dir).collect()
    assert {row[:2]: row.source_rows for row in rows} == count_by_month("landed")
    for row in rows:
        exact = new_header_counts.get(row[:2], 0)
        assert abs(row.estimated_new - exact) <= max(3, 0.05 * exact)
