"""Tests for the models: holdout accuracy, data leakage, and edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.duckdb_sql import with_shared_views
from orderlake.lines import typed
from orderlake.models import queries
from orderlake.models.behaviour import FEATURE_COLUMNS, cluster_customers
from orderlake.models.recommendations import recommend_products
from orderlake.models.shipping_days import predict_shipping_days
from orderlake.periods import MODEL_CUTOFF_DATE, RUN_DATE, Span
from orderlake.sources.readers import read_table
from tests.checks import assert_matches_sql, fetch_sql_rows
from tests.samples import make_line, table


@pytest.fixture(scope="module")
def archive(test_data) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(test_data / "sf0.1")


@pytest.fixture(params=["odd", "empty"])
def awkward(request, odd_tables, empty_tables) -> str:
    return odd_tables if request.param == "odd" else empty_tables


def purchases_by_customer(data_dir: str, date_predicate: str) -> dict[str, set[str]]:
    sql = f"""
        SELECT customer_id, list(product_id) FROM landed
        WHERE customer_id NOT NULL AND product_id NOT NULL AND ordered_on {date_predicate} GROUP BY 1"""
    return defaultdict(
        set,
        {
            customer: set(products)
            for customer, products in fetch_sql_rows(sql, data_dir)
        },
    )


def test_forecast_beats_mean_baseline(spark, archive):
    sql = """
        SELECT category, sum(amount) / 427 FROM lines
        WHERE ordered_on BETWEEN '2023-10-01' AND '2024-11-30' GROUP BY 1"""
    daily_pdf = queries.daily_sales_forecast(spark, archive).toPandas()
    baseline = daily_pdf.category.map(dict(fetch_sql_rows(sql, archive)))
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() <= 0.85 * (
        baseline - daily_pdf.actual
    ).abs().sum()


def test_forecast_covers_every_known_category(spark, awkward):
    forecast_df = queries.daily_sales_forecast(spark, awkward)
    sql = """
        SELECT known.category, day::DATE AS order_date, coalesce(sum(amount), 0) AS actual
        FROM (
            SELECT DISTINCT category FROM lines
            WHERE category NOT NULL AND ordered_on BETWEEN '2023-10-01' AND '2024-11-30'
        ) known
        JOIN generate_series(DATE '2024-12-01', DATE '2024-12-28', INTERVAL 1 DAY) days(day) ON true
        LEFT JOIN (SELECT category, ordered_on, amount FROM lines) sold
            ON sold.category = known.category AND ordered_on = day
        GROUP BY ALL"""
    valid_df = forecast_df.filter("forecast >= 0 AND forecast < double('inf')")
    assert_matches_sql(valid_df.drop("forecast"), with_shared_views(sql), awkward)


def test_repeat_purchase_model_meets_auc_threshold(spark, archive):
    customers_pdf = queries.repeat_purchase_model(spark, archive).toPandas()
    n_positive = customers_pdf.ordered_again.sum()
    n_negative = (~customers_pdf.ordered_again).sum()
    rank_sum = customers_pdf.probability.rank()[customers_pdf.ordered_again].sum()
    roc_auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert roc_auc >= 0.75


def test_every_known_customer_gets_a_probability(spark, awkward):
    sql = """
        SELECT customer_id,
            bool_or(ordered_on BETWEEN '2024-12-01' AND '2024-12-30') AS ordered_again
        FROM lines WHERE customer_id NOT NULL
        GROUP BY 1 HAVING min(ordered_on) < '2024-12-01'"""
    valid_df = queries.repeat_purchase_model(spark, awkward).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(valid_df.drop("probability"), with_shared_views(sql), awkward)


def test_shipping_days_model_beats_median_baseline(spark, archive):
    sql = """
        SELECT median(shipped_on - ordered_on)
        FROM (SELECT DISTINCT order_id, ordered_on, shipped_on, ship_mode, city FROM landed)
        WHERE ordered_on < '2024-10-01' AND shipped_on - ordered_on BETWEEN 0 AND 60"""
    [(median,)] = fetch_sql_rows(sql, archive)
    labelled_df = queries.shipping_days_model(spark, archive).dropna(
        subset="actual_days"
    )
    mae_cols = [
        F.avg(F.abs(labelled_df.actual_days - prediction))
        for prediction in (labelled_df.predicted_days, median)
    ]
    model_mae, baseline_mae = labelled_df.agg(*mae_cols).first()
    assert model_mae <= 0.8 * baseline_mae


def test_every_shipment_outside_training_set_gets_a_prediction(spark, awkward):
    sql = """
        SELECT DISTINCT order_id, ordered_on AS order_date, shipped_on AS ship_date, ship_mode,
            city, if(shipped_on - ordered_on BETWEEN 0 AND 60, shipped_on - ordered_on, NULL)::INT
                AS actual_days
        FROM landed
        WHERE ordered_on >= '2024-10-01' OR ordered_on NOT NULL AND actual_days IS NULL"""
    valid_df = queries.shipping_days_model(spark, awkward).filter(
        "predicted_days BETWEEN 0 AND 60"
    )
    assert_matches_sql(valid_df.drop("predicted_days"), with_shared_views(sql), awkward)


def test_ship_date_does_not_leak_into_shipping_prediction(spark):
    train_rows = [
        make_line(order_id=order_id, order_date="02/09/2024", ship_date="05/09/2024")
        for order_id in "abc"
    ]
    test_rows = [
        make_line(ship_date="31/12/2024"),
        make_line(ship_date=None, ship_mode="Unseen", city=None),
    ]
    predictions_df = predict_shipping_days(
        table(spark, "order_lines", train_rows + test_rows), date(2024, 10, 1)
    )
    assert [row.predicted_days for row in predictions_df.collect()] == [3, 3]


def test_behaviour_clusters_have_low_within_cluster_variance(spark, archive):
    customers_pdf = queries.customer_behaviour_clusters(spark, archive).toPandas()
    log_features = np.log1p(customers_pdf[list(FEATURE_COLUMNS)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = customers_pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_every_customer_gets_features_and_a_cluster(spark, awkward):
    sql = """
        SELECT customer_id, (DATE '2025-01-01' - max(ordered_on))::INT AS recency_days,
            count(*) AS line_count, greatest(sum(amount), 0) AS spend
        FROM lines WHERE customer_id NOT NULL AND ordered_on <= '2025-01-01' GROUP BY 1"""
    valid_df = queries.customer_behaviour_clusters(spark, awkward).filter(
        "cluster_no BETWEEN 0 AND 4"
    )
    assert_matches_sql(valid_df.drop("cluster_no"), with_shared_views(sql), awkward)


def test_customers_with_identical_features_form_one_cluster(spark):
    lines_df = table(
        spark,
        "order_lines",
        [make_line(customer_id=customer_id) for customer_id in "ab"],
    )
    assert [
        row.cluster_no for row in cluster_customers(lines_df, RUN_DATE, 5).collect()
    ] == [0, 0]


def verify_and_count_hits(spark, data_dir: str) -> int:
    """Validate each customer's recommendations and count those bought in the holdout period."""
    train_purchases = purchases_by_customer(data_dir, "< '2024-12-01'")
    holdout_purchases = purchases_by_customer(
        data_dir, "BETWEEN '2024-12-01' AND '2024-12-31'"
    )
    catalogue = set().union(*train_purchases.values())
    rows = sorted(queries.product_recommendations(spark, data_dir).collect())

    recommendations = defaultdict(set)
    for customer, rank, product, bought_later in rows:
        recommendations[customer].add(product)
        assert rank == len(recommendations[customer])
        assert (
            customer in train_purchases
            and product in catalogue
            and product not in train_purchases[customer]
        )
        assert bought_later == (product in holdout_purchases[customer])
    for customer, products in train_purchases.items():
        assert len(recommendations[customer]) == min(5, len(catalogue) - len(products))
    return sum(row.bought_later for row in rows)


def test_recommendations_beat_best_seller_baseline(spark, archive):
    train_purchases = purchases_by_customer(archive, "< '2024-12-01'")
    holdout_purchases = purchases_by_customer(
        archive, "BETWEEN '2024-12-01' AND '2024-12-31'"
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_seller_hits = sum(
        product in holdout_purchases[customer]
        for customer, products in train_purchases.items()
        for product in islice(
            (candidate for candidate in best_sellers if candidate not in products), 5
        )
    )
    assert verify_and_count_hits(spark, archive) > best_seller_hits


def test_recommendations_reach_limit_unless_candidates_are_exhausted(spark, awkward):
    verify_and_count_hits(spark, awkward)


def test_recommendations_skip_already_purchased_best_sellers(spark):
    rows = [
        make_line(
            customer_id=f"CU-{product_count}",
            product_id=f"P{n:02d}",
            order_date="01/01/2024",
        )
        for product_count in (30, 31, 32)
        for n in range(product_count)
    ]
    holdout_period = Span(MODEL_CUTOFF_DATE, RUN_DATE)
    recommendations_df = recommend_products(
        table(spark, "order_lines", rows), holdout_period, limit=1
    )
    assert sorted(recommendations_df.collect()) == [
        ("CU-30", 1, "P30", False),
        ("CU-31", 1, "P31", False),
    ]


@pytest.mark.parametrize(
    "query, outcome",
    [
        (queries.daily_sales_forecast, "actual"),
        (queries.repeat_purchase_model, "ordered_again"),
        (queries.product_recommendations, "bought_later"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, test_data, tmp_path, query, outcome
):
    full_data_dir = str(test_data / "sf0.001")
    train_df = read_table(spark, full_data_dir, "order_lines").filter(
        typed("order_date") < MODEL_CUTOFF_DATE
    )
    train_df.write.parquet(str(tmp_path / "order_lines.parquet"))
    with_holdout, without_holdout = (
        sorted(query(spark, data_dir).drop(outcome).collect())
        for data_dir in (full_data_dir, str(tmp_path))
    )
    assert with_holdout
    assert list(map(tuple, with_holdout)) == [
        pytest.approx(tuple(row)) for row in without_holdout
    ]
