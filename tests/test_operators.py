"""Tests for the generic operators against hand-written and brute-force expected results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.columns import (
    rename_columns,
    require_columns,
    snake_case_columns,
)
from orderlake.operators.components import connected_components, link_by_shared_key
from orderlake.operators.containment import find_first_supersets
from orderlake.operators.dedup import drop_repeats, latest_per_key
from orderlake.operators.delta import distinct_difference, multiset_difference
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.ranking import top_n_per_group, with_preceding_sum
from orderlake.operators.recency import recency_counts
from orderlake.periods import Span
from tests.checks import row_counts
from tests.samples import make_df


def test_column_names_with_dots_and_backticks_are_supported(spark):
    df = snake_case_columns(
        spark.range(1).select("id", "id").toDF("Qty.Sold", "Odd `Name`")
    )
    assert drop_repeats(df, ["qty.sold"]).columns == ["qty.sold", "odd_`name`"]


def test_column_errors_list_all_offending_columns(spark):
    df = spark.range(1).select("id", "id").toDF("a b", "A_b")
    with pytest.raises(ValueError, match="share a name: a b, A_b"):
        snake_case_columns(df)
    with pytest.raises(ValueError, match="missing columns: c"):
        rename_columns(df, {"c": "d"})
    with pytest.raises(ValueError, match="missing columns: c, d"):
        require_columns(df, ["a b", "c", "d"])


def test_deduplication_can_ignore_lineage_columns(spark):
    df = make_df(
        spark, "id note file", [(1, None, "b"), (1, None, "a"), (1, "", "b")] * 2
    )
    assert drop_repeats(df).count() == 3
    assert row_counts(drop_repeats(df, ["file"])) == Counter(
        [(1, None, "a"), (1, "", "b")]
    )


def test_latest_per_key_ranks_null_lowest_and_breaks_ties(spark):
    df = make_df(
        spark, "id at note", [(1, None, "z"), (1, 2, "a"), (1, 2, "b"), (None, 1, None)]
    )
    assert row_counts(latest_per_key(df, ["id"], ["at"])) == Counter(
        [(1, 2, "b"), (None, 1, None)]
    )


def test_differences_match_columns_by_name_and_are_null_safe(spark):
    new_df = make_df(
        spark, "id note", [(1, "a")] * 3 + [(2, None), (3, "c"), (3, "c"), (None, "")]
    )
    old_df = make_df(
        spark,
        "extra note id",
        [(0, "a", 1), (0, None, 2), (0, None, 2), (0, None, None)],
    )
    assert row_counts(distinct_difference(new_df, old_df)) == Counter(
        [(3, "c"), (None, "")]
    )
    assert row_counts(multiset_difference(new_df, old_df)) == Counter(
        {(1, "a"): 2, (3, "c"): 2, (None, ""): 1}
    )


def test_chunked_multiset_difference_matches_except_all(spark):
    new_df = make_df(spark, "id", [(n,) for n in range(1, 12) for _ in range(n)])
    old_df = make_df(spark, "id", [(n,) for n in range(1, 12)] * 2)
    assert row_counts(multiset_difference(new_df, old_df, block=3)) == row_counts(
        new_df.exceptAll(old_df)
    )


def test_recency_counts_future_dates_in_all_windows_and_nulls_only_in_total(spark):
    today = date(2020, 1, 10)
    order_dates = [today - timedelta(age) for age in (0, 5, 6, 15, 30, 31, -3)] + [None]
    df = make_df(spark, "key order_date copies", [("k", day, 2) for day in order_dates])
    assert recency_counts(df, ["key"], today).first() == ("k", 3, 5, 6, 8)
    assert recency_counts(df, [], today, days=[0, 31], weight="copies").first() == (
        4,
        14,
        16,
    )


def test_fill_missing_days_covers_date_range_for_every_key(spark):
    start, end = date(2024, 2, 29), date(2024, 3, 1)
    totals_df = make_df(spark, "key day amount", [("a", start, 5), (None, None, 7)])
    assert row_counts(
        fill_missing_days(totals_df, ["key"], "day", Span(start, end))
    ) == Counter([("a", start, 5), ("a", end, 0), (None, start, 0), (None, end, 0)])


def test_top_n_per_group(spark):
    df = make_df(spark, "key score", [("a", 1), ("a", 3), ("a", 2), (None, 9)])
    top_df = top_n_per_group(df, ["key"], [F.desc("score")], 2)
    assert row_counts(top_df) == Counter([("a", 3, 1), ("a", 2, 2), (None, 9, 1)])


def test_running_totals_carry_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice(["big", "big", "a", None]), n, rng.randrange(9)) for n in range(200)
    ]
    expected = Counter(
        (key, position, weight, sum(w for k, p, w in rows if k == key and p < position))
        for key, position, weight in rows
    )
    df = make_df(spark, "key place weight", rows)
    assert (
        row_counts(with_preceding_sum(df, ["key"], ["place"], F.col("weight"), "total"))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, n) for n in range(100, 150)],
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = Counter((node, root) for node, root in labels.items() if node != root)
    assert (
        row_counts(connected_components(make_df(spark, "node root", edges))) == expected
    )


def test_link_by_shared_key_emits_one_edge_per_node(spark):
    df = spark.range(1_000).withColumn("key", F.lit("same"))
    assert row_counts(link_by_shared_key(df, "id", ["key"]), "root") == {(0,): 1_000}


def test_first_supersets_match_pairwise_comparison(spark):
    rng = random.Random(3)
    sets = {n: set(rng.sample(range(7), rng.randint(1, 5))) for n in range(-5, 25)}
    expected = Counter()
    for set_id, items in sets.items():
        superset_ids = [
            other_id
            for other_id in sets
            if other_id < set_id and items <= sets[other_id]
        ]
        expected.update((set_id, superset_id) for superset_id in superset_ids[:1])
    members_df = make_df(
        spark, "set_id item", [(n, item) for n in sets for item in sets[n]]
    )
    assert row_counts(find_first_supersets(members_df, ["item"])) == expected


@pytest.mark.parametrize("min_baskets", [2, 9])
def test_frequent_itemsets_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(4)
    baskets = [rng.sample(range(9), rng.randint(1, 6)) for _ in range(80)]
    baskets += [range(25), range(3, 20), range(0, 40, 2), [99]]
    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_itemsets(
        make_df(spark, "basket item", rows), min_baskets, 4
    ).collect()
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        (items, count)
        for items, count in support_counts.items()
        if count >= min_baskets
    )
