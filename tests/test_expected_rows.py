"""Test the packaged queries on small synthetic inputs against hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from orderlake.catalog import QUERIES
from tests.checks import row_counts
from tests.samples import (
    CSV_HEADER,
    CSV_RECORD,
    make_line,
    make_stored_header,
    make_uploads,
    write_tables,
)

MAY, JUNE, AUGUST = (datetime(2024, month, 1) for month in (5, 6, 8))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_tied_customers_get_equal_rfm_scores(run):
    amounts = {"a": "1", "b": "5", "c": "5.001", "d": "5", "e": "9"}
    lines = [
        make_line(customer_id=customer_id, sales=amount)
        for customer_id, amount in amounts.items()
    ]
    lines += [
        make_line(
            customer_id="a", order_id="SO-2", order_date="01/01/2025", sales=None
        ),
        make_line(customer_id="later", order_date="02/01/2025"),
    ]
    assert row_counts(run("customer_rfm_scores", order_lines=lines)) == Counter(
        [
            ("a", 0, 2, 1.0, 5, 5, 1),
            *[(customer_id, 2, 1, 5.0, 1, 1, 2) for customer_id in "bcd"],
            ("e", 2, 1, 9.0, 1, 1, 5),
        ]
    )


def test_change_feed_deletes_missing_lines_only_within_restated_range(run):
    dates = ["30/11/2024", "01/12/2024", "07/01/2025", "08/01/2025", "1/12/2024"]
    old_lines = [
        make_line(n, order_date=raw_date) for n, raw_date in enumerate(dates)
    ] + [make_line(7), make_line(8)]
    new_lines = [
        make_line(7),
        make_line(8, city=None, sales="12.5"),
        make_line(8, file_id=0),
        make_line(9),
        make_line(None),
    ]
    assert row_counts(
        run("extract_change_feed", order_lines=old_lines, order_lines_next=new_lines)
    ) == Counter(
        [
            (1, "delete", "SO-1", None),
            (2, "delete", "SO-1", None),
            (8, "update", "SO-1", "city,sales"),
            (9, "insert", "SO-1", None),
        ]
    )


HISTORY = [
    make_stored_header(city=city, execution_datetime=run_time)
    for city, run_time in [
        ("Ely", MAY),
        ("Rye", MAY),
        ("Ely", JUNE),
        ("Ely", JUNE),
        ("Ayr", AUGUST),
    ]
]


def test_headers_from_same_run_share_version(run):
    versions_df = run("golden_sales_versions", order_history=HISTORY)
    assert row_counts(
        versions_df, "city", "version_no", "valid_from", "valid_to"
    ) == Counter(
        [("Ely", 1, MAY, AUGUST), ("Rye", 1, MAY, AUGUST), ("Ayr", 2, AUGUST, None)]
    )


def test_as_of_snapshot_uses_latest_prior_run_per_order(run):
    snapshot_df = run("golden_sales_as_of", order_history=HISTORY)
    assert row_counts(snapshot_df, "city", "execution_datetime") == {("Ely", JUNE): 1}


def test_backlog_includes_open_orders_from_before_date_range(run):
    orders = [
        ("shipped before", date(2023, 6, 1), date(2023, 6, 30)),
        ("carried over", date(2023, 6, 1), date(2023, 7, 2)),
        ("half shipped", date(1900, 1, 1), date(2023, 7, 1)),
        ("half shipped", date(1900, 1, 1), None),
        ("backwards", date(2023, 7, 3), date(2023, 7, 1)),
    ]
    history = [
        make_stored_header(
            order_id=order_id, order_date=ordered_on, shipment_date=shipped_on
        )
        for order_id, ordered_on, shipped_on in orders
    ]
    daily_rows = sorted(run("open_order_backlog", order_history=history).collect())
    assert [row[1:] for row in daily_rows[:4]] == [
        (0, 0, 2),
        (0, 1, 1),
        (1, 1, 1),
        (0, 0, 1),
    ]
    assert (len(daily_rows), daily_rows[-1]) == (550, (date(2024, 12, 31), 0, 0, 1))


def test_previous_amount_is_null_after_missing_month(run):
    sales = {"31/12/2023": "1", "01/01/2024": "2", "01/03/2024": "4", "n/a": "8"}
    lines = [
        make_line(order_date=raw_date, sales=amount)
        for raw_date, amount in sales.items()
    ] * 2
    mart_df = run("monthly_sales_mart", order_lines=lines)
    assert row_counts(
        mart_df, "order_month", "line_count", "amount", "previous_amount"
    ) == Counter(
        [
            (date(2023, 12, 1), 1, 1.0, None),
            (date(2024, 1, 1), 1, 2.0, 1.0),
            (date(2024, 3, 1), 1, 4.0, None),
            (None, 1, 8.0, None),
        ]
    )


def test_cohort_is_assigned_by_first_order_within_date_range(run):
    orders = [
        ("a", "30/09/2023"),
        ("a", "31/12/2023"),
        ("a", "01/02/2024"),
        ("b", "01/12/2023"),
    ]
    lines = [
        make_line(customer_id=customer_id, order_date=raw_date)
        for customer_id, raw_date in orders
    ]
    assert row_counts(run("customer_cohort_retention", order_lines=lines)) == Counter(
        [(date(2023, 12, 1), 0, 2, 2, 1.0), (date(2023, 12, 1), 2, 1, 2, 0.5)]
    )


COUNTRY_CHANGE_LINES = [
    make_line(order_date=f"0{day}/05/2024", country=country, file_id=file_id)
    for day, country, file_id in [
        (1, "A", 1),
        (2, "A", 1),
        (3, "Z", 1),
        (3, "B", 2),
        (4, "A", 1),
    ]
]


def test_reverted_attribute_starts_new_validity_period(run):
    periods_df = run("customer_attribute_history", order_lines=COUNTRY_CHANGE_LINES)
    may_1, may_3, may_4 = (date(2024, 5, day) for day in (1, 3, 4))
    assert row_counts(periods_df, "country", "valid_from", "valid_to") == Counter(
        [("A", may_1, may_3), ("B", may_3, may_4), ("A", may_4, None)]
    )


def test_master_record_uses_latest_non_null_value_per_column(run):
    lines = [
        *COUNTRY_CHANGE_LINES,
        make_line(country=None, segment="Trade"),
        make_line(order_date=None, country="Q"),
    ]
    assert row_counts(run("customer_master_record", order_lines=lines)) == {
        ("CU-1", "Ann Lee", "Trade", "A", 5, 7): 1
    }


def test_top_products_break_ties_by_product_id(run):
    sales = [
        ("P2", "02/12/2024", "3"),
        ("P10", "01/01/2025", "4"),
        ("P10", "01/01/2025", "-1"),
    ]
    sales += [("old", "01/12/2024", "9"), ("ahead", "02/01/2025", "9")]
    lines = [
        make_line(product_id=product_id, order_date=raw_date, sales=amount)
        for product_id, raw_date, amount in sales
    ]
    assert row_counts(run("top_recent_products", order_lines=lines)) == Counter(
        [("Avia", 1, "P10", 3.0, 2), ("Avia", 2, "P2", 3.0, 1)]
    )


def test_lead_times_exclude_null_and_out_of_range_values(run):
    ship_dates = [
        date(2024, 1, 1),
        date(2024, 1, 3),
        date(2024, 1, 7),
        date(2024, 3, 1),
    ]
    ship_dates += [None, date(2023, 12, 31), date(2024, 3, 2)]
    history = [
        make_stored_header(order_date=date(2024, 1, 1), shipment_date=day)
        for day in ship_dates
    ]
    assert row_counts(run("shipping_lead_times", order_history=history * 2)) == {
        ("Regular", "Ely", 7, 3, 17.0, 2, 60): 1
    }


def test_load_audit_includes_unlisted_and_empty_files(run):
    lines = [
        make_line(1),
        make_line(1),
        make_line(2, order_date="", ship_date=None, sales="$1"),
    ]
    landing_files = [{"file_id": 2, "file_name": "quiet.csv", "landed_at": MAY}]
    assert row_counts(
        run("file_load_audit", order_lines=lines, landing_files=landing_files)
    ) == Counter(
        [(1, None, 3, 2, 1, 1, 0, 1, 12.5), (2, "quiet.csv", 0, 0, 0, 0, 0, 0, 0.0)]
    )


def test_resent_file_must_be_subset_of_single_earlier_file(run):
    row_ids_by_file = {1: [1, 2], 2: [3], 3: [2, 1, 1], 4: [2], 5: [2, 3]}
    lines = [
        make_line(n, file_id=file_id)
        for file_id, row_ids in row_ids_by_file.items()
        for n in row_ids
    ]
    assert row_counts(run("resent_file_detection", order_lines=lines)) == Counter(
        [(3, 1, 2, True), (4, 1, 1, False)]
    )


def test_rollup_distinguishes_subtotal_nulls_from_data_nulls(run):
    lines = [
        make_line(segment=None),
        make_line(order_date="02/01/2024"),
        make_line(order_date=None),
    ]
    rollup_df = run("recency_rollup", order_lines=lines).filter(
        "within_days IN (90, 365)"
    )
    assert row_counts(
        rollup_df, "group_level", "segment", "within_days", "line_count"
    ) == Counter(
        [
            *[("segment", None, days, 1) for days in (90, 365)],
            ("segment", "Home", 90, 0),
            ("segment", "Home", 365, 1),
            *[(level, None, 90, 1) for level in ("country", "all")],
            *[(level, None, 365, 2) for level in ("country", "all")],
        ]
    )


def test_trailing_sum_includes_sales_before_date_range(run):
    daily_df = run(
        "daily_sales_trailing", order_lines=[make_line(order_date="30/09/2023")]
    )
    nonzero_df = daily_df.filter("amount_last_5_days != 0")
    assert row_counts(
        nonzero_df, "order_date", "amount", "amount_last_5_days"
    ) == Counter((date(2023, 10, day), 0.0, 12.5) for day in range(1, 6))


def test_frequent_product_sets_require_min_support_of_three_baskets(run):
    baskets = ["abc", "abc", "aabd", "d"]
    lines = [
        make_line(order_id=str(n), product_id=p)
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    assert row_counts(run("frequent_product_sets", order_lines=lines)) == {
        ("a,b", 2, 3, 0.75): 1
    }


def test_identity_clusters_link_customer_ids_transitively(run):
    customers = [("c", "Ann Lee", "1"), ("b", "ANNLEE", "1"), ("b", "Ann Ray", "2")]
    customers += [("a", "annray", "2"), ("d", "Ann Lee", ""), ("e", "Ann Lee", "")]
    customers += [(" ", "Ann Lee", "1")]
    lines = [
        make_line(customer_id=customer_id, customer_name=name, postal_code=code)
        for customer_id, name, code in customers
    ]
    assert row_counts(run("customer_identity_clusters", order_lines=lines)) == Counter(
        [
            *((customer_id, "a", 3) for customer_id in "abc"),
            ("d", "d", 1),
            ("e", "e", 1),
        ]
    )


def test_recency_counts_distinct_orders_and_ignores_future_last_order_date(run):
    orders = [
        ("a", "27/12/2024"),
        ("a", "01/01/2020"),
        ("b", "26/12/2024"),
        ("c", "09/01/2025"),
    ]
    lines = [
        make_line(order_id=order_id, order_date=raw_date)
        for order_id, raw_date in [*orders, ("d", None)]
    ]
    assert row_counts(run("customer_distinct_order_recency", order_lines=lines)) == {
        ("CU-1", 2, 3, 3, 4, date(2024, 12, 27)): 1
    }


def test_multiset_difference_keeps_extra_duplicates_from_next_extract(run):
    old_lines = [
        make_line(1, order_date=None),
        make_line(2),
        make_line(2),
        make_line(3, city=""),
    ]
    new_lines = [
        *[make_line(1, order_date=None, file_id=2)] * 3,
        make_line(2),
        make_line(3, city=None),
    ]
    added_df = run(
        "extract_multiset_difference", order_lines=old_lines, order_lines_next=new_lines
    )
    assert row_counts(added_df, "row_id") == {(1,): 2, (3,): 1}


def test_restatement_applies_updates_and_deletes(run):
    old_lines = [
        make_line(1, order_date="01/05/2024"),
        make_line(2, order_date="01/05/2024"),
        make_line(3),
    ]
    new_lines = [make_line(1, order_date="01/05/2024", sales="1")]
    assert row_counts(
        run("sales_restatement", order_lines=old_lines, order_lines_next=new_lines)
    ) == Counter(
        [(date(2024, 5, 1), 2, 2, 25.0, 13.5), (date(2024, 12, 1), 1, 0, 12.5, 0.0)]
    )


LISTING = [
    {"file_id": 2, "file_name": "two.csv", "landed_at": datetime(2024, 12, 31, 23)}
]
DUPLICATE_LINES = [
    make_line(1, file_id=2),
    make_line(1, file_id=2),
    make_line(1, file_id=5),
    make_line(2, file_id=5),
]


def test_lineage_traces_header_to_source_files(run):
    [header] = run(
        "golden_sales_lineage", order_lines=DUPLICATE_LINES, landing_files=LISTING
    ).collect()
    assert header[-5:] == (4, 2, 2, 5, "two.csv")


def test_dedup_counts_duplicates_across_files(run):
    deduplicated_df = run("dedup_across_files", order_lines=DUPLICATE_LINES)
    assert row_counts(
        deduplicated_df, "row_id", "first_file_id", "file_count", "copies"
    ) == Counter([(1, 2, 2, 3), (2, 5, 1, 1)])


def test_reconciliation_classifies_unmatched_headers(run):
    history = [*HISTORY, make_stored_header(order_id=None, city="Lost")]
    lines = [make_line(), make_line(order_id=None, city="New")]
    result_df = run(
        "golden_sales_reconciliation", order_lines=lines, order_history=history
    )
    assert row_counts(result_df, "city", "status") == Counter(
        [
            ("Rye", "superseded"),
            ("Ayr", "superseded"),
            ("Lost", "gone"),
            ("New", "not_loaded"),
        ]
    )


def test_run_audit_reports_appended_duplicates(run):
    assert row_counts(run("golden_sales_run_audit", order_history=HISTORY)) == Counter(
        [(MAY, 2, 2, 0, 1, 2), (JUNE, 2, 0, 2, 1, 4), (AUGUST, 1, 1, 0, 1, 5)]
    )


def test_partition_is_oversized_above_three_times_median(run):
    dates = [*["08/01/2024"] * 7, "8/1/2024", "n/a", "09/01/2024"]
    lines = [make_line(n, order_date=raw_date) for n, raw_date in enumerate(dates)]
    assert row_counts(run("partition_inventory", order_lines=lines)) == Counter(
        [
            ("2024", "01", "08", 8, 1, 0.8, True),
            ("2024", "01", "09", 1, 0, 0.1, False),
            (None, None, None, 1, 1, 0.1, False),
        ]
    )


def test_date_repair_uses_first_matching_format(run):
    expected = [
        (" 2/1/2024 10:30 ", "day_first", date(2024, 1, 2)),
        ("2024-2-29", "iso", date(2024, 2, 29)),
        ("01/13/2024", "month_first", date(2024, 1, 13)),
        ("31/02/2024", "none", None),
    ]
    lines = [
        make_line(),
        *(make_line(order_date=raw_date) for raw_date, _, _ in expected),
    ]
    result_df = run("order_date_repair", order_lines=lines)
    assert row_counts(result_df, "order_date", "reading", "repaired_date") == Counter(
        expected
    )


def test_amounts_are_repaired_unless_ambiguous(run):
    expected = [
        ("1,5", "decimal_comma", 1.5),
        ("$2", "currency_sign", 2),
        ("1,250", "none", None),
    ]
    lines = [
        make_line(),
        *(make_line(sales=raw_amount) for raw_amount, _, _ in expected),
    ]
    result_df = run("amount_repair", order_lines=lines)
    assert row_counts(result_df, "sales", "reading", "repaired_amount") == Counter(
        expected
    )


CITY_VARIANT_LINES = [make_line(city=city) for city in ("Ely", "Ely", "ELY ", None)]


def test_nulls_and_spelling_variants_count_as_header_conflicts(run):
    conflicts_df = run(
        "order_header_conflicts",
        order_lines=[*CITY_VARIANT_LINES, make_line(order_id="SO-2")],
    )
    assert row_counts(conflicts_df) == {("SO-1", 3, 1, 1, 1, 3, 1): 1}


def test_spelling_variant_maps_to_most_frequent_spelling(run):
    assert row_counts(run("spelling_variants", order_lines=CITY_VARIANT_LINES)) == {
        ("city", "ELY ", "Ely", 1): 1
    }


def test_column_profile_includes_duplicate_rows(run):
    city_profile_df = run("column_profile", order_lines=CITY_VARIANT_LINES).filter(
        "column_name = 'city'"
    )
    assert row_counts(city_profile_df) == {("city", 1, 1, 2, 3, 4, "Ely", 2): 1}


def test_late_arrival_report_keeps_negative_delays_and_skips_unlisted_files(run):
    lines = [*DUPLICATE_LINES, make_line(order_date="02/01/2025", file_id=2)]
    delays_df = run("late_arrival_report", order_lines=lines, landing_files=LISTING)
    assert row_counts(delays_df) == Counter([(-2, 1, 1, 0.5), (1, 1, 1, 1.0)])


def test_daily_volume_baseline_uses_same_weekday_of_previous_four_weeks(run):
    volumes = {1: 9, 8: 2, 15: 4, 22: 0, 29: 1, 30: 1}
    dates = [f"{day:02}/10/2023" for day in Counter(volumes).elements()]
    lines = [make_line(n, order_date=raw_date) for n, raw_date in enumerate(dates)]
    daily_rows = sorted(run("daily_volume_check", order_lines=lines).collect())
    assert [row[1:] for row in daily_rows[:3]] == [
        (1, 3.0, "low"),
        (1, 0.0, "high"),
        (0, 0.0, "ok"),
    ]


MALFORMED_UPLOADS = make_uploads(
    f'{CSV_HEADER}\n"open\n{CSV_RECORD}\n\n1,2', "File-Path,file path\n+07,1e3", '"'
)


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        ("csv_header_validation", "status", [("ok",), ("collision",), ("malformed",)]),
        ("csv_header_ingest", "upload_id line_no city", [(1, 3, "Ely")]),
        (
            "csv_malformed_quarantine",
            "upload_id line_no reason",
            [(1, 2, "bad_quotes"), (1, 5, "too_few_fields"), (3, 1, "bad_header")],
        ),
        (
            "csv_bare_read",
            "line_no _c1",
            [(1, "Order ID"), (3, "SO-1"), (5, "2"), (1, "file path"), (2, "1e3")],
        ),
    ],
)
def test_uploads_are_validated_line_by_line(run, name, columns, expected):
    assert row_counts(
        run(name, csv_uploads=MALFORMED_UPLOADS), *columns.split()
    ) == Counter(expected)


def test_reports_upload_column_name_collisions_and_inferred_types(run):
    names_df = run("column_name_normalisation", csv_uploads=MALFORMED_UPLOADS).filter(
        "upload_id = 2"
    )
    assert row_counts(names_df, "clean_name", "collides", "reserved") == {
        ("file_path", True, True): 2
    }
    types_df = run("csv_type_inference", csv_uploads=MALFORMED_UPLOADS).filter(
        "upload_id = 2"
    )
    assert row_counts(types_df, "position", "data_type") == Counter(
        [(1, "int"), (2, "double")]
    )
