"""Tests for pruning, shuffle counts and data skew handling in query plans."""

import re

import pytest
from pyspark.sql import functions as F

from orderlake.catalog import QUERIES
from orderlake.operators.components import connected_components
from orderlake.operators.ranking import top_n_per_group
from orderlake.operators.skew import join_lookup
from orderlake.plans.silver import load_silver, read_quarter, to_silver
from orderlake.schema import DATE_PARTS
from orderlake.sources.tables import ParquetTable
from orderlake.sources.workspace import get_shared_folder
from tests.checks import row_counts, corrupt_files, final_plan, local_path, file_mtimes
from tests.samples import make_stored_header, table

# Lower the thresholds so that a few thousand rows trigger the same plans as terabytes of data.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark, settings):
    """Return a skewed DataFrame in which every third row has the same key."""
    settings(LOW_THRESHOLD_SETTINGS)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.fixture
def history(spark, tmp_path):
    golden_table = ParquetTable(spark, str(tmp_path), DATE_PARTS)
    rows = [make_stored_header(month=month) for month in ("02", "07", None)]
    golden_table.append(table(spark, "order_history", rows))
    return golden_table


def test_read_quarter_prunes_partitions(history):
    corrupt_files(history.path, "*/month=*[!2]/*/*.parquet")
    quarter_df = read_quarter(history, 2024, 1)
    assert [row.month for row in quarter_df.collect()] == ["02"] and len(
        quarter_df.inputFiles()
    ) == 1
    assert read_quarter(history, 2024, 4).isEmpty()


def test_connected_components_keeps_only_latest_intermediate_table(spark):
    def list_intermediate_tables() -> set:
        return set(local_path(get_shared_folder(spark)).glob("*/intermediate-*"))

    tables_before = list_intermediate_tables()
    chain_df = spark.range(20).select(
        F.col("id").alias("root"), (F.col("id") + 1).alias("node")
    )
    assert set(row_counts(connected_components(chain_df), "root")) == {(0,)}
    assert len(list_intermediate_tables() - tables_before) == 1


def test_join_lookup_splits_skewed_key(skewed):
    totals_df = skewed.groupBy("key").count()
    assert "SortMergeJoin(skew=true)" in final_plan(
        join_lookup(skewed, totals_df, ["key"], "left")
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    df = skewed.filter("key < 10")
    ParquetTable(spark, str(tmp_path), ("key",)).append(df)
    assert len(file_mtimes(f"{tmp_path}/key=0")) > 4

    # Spark splits whole shuffle partitions, so keys co-located with the skewed key are split too.
    partition_by_key = dict(
        df.selectExpr("key", "pmod(hash(string(key)), 32)").distinct().collect()
    )
    unskewed_keys = [
        key
        for key, partition in partition_by_key.items()
        if partition != partition_by_key[0]
    ]
    assert {len(file_mtimes(f"{tmp_path}/key={key}")) for key in unskewed_keys} == {1}


def test_top_n_applies_partial_group_limit_before_shuffle(skewed):
    plan = final_plan(top_n_per_group(skewed, ["key"], ["value"], 3))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("bronze_date_parts", 0),
        ("csv_header_validation", 0),
        ("column_name_normalisation", 0),
        ("silver_typed", 1),
        ("gold_sales_delta", 1),
        ("gold_customer_recency", 2),
    ],
)
def test_core_queries_have_no_extra_shuffles(spark, odd_tables, name, shuffles):
    assert final_plan(QUERIES[name](spark, odd_tables)).count("Exchange ") == shuffles


def test_gold_sales_prunes_unused_columns(spark, odd_tables):
    read_schema = "order_id:string,order_date:string,ship_date:string,ship_mode:string,city:string"
    assert f"ReadSchema: struct<{read_schema}>" in final_plan(
        QUERIES["gold_sales"](spark, odd_tables)
    )


def test_as_of_timestamp_filter_is_pushed_down(spark, odd_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(QUERIES["golden_sales_as_of"](spark, odd_tables))
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(execution_datetime", plan)
