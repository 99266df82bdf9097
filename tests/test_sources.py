"""Tests for reading and writing files and tables."""

import shutil
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from orderlake.schema import DATE_PARTS
from orderlake.sources.layered import LayeredTable
from orderlake.sources.readers import read_files
from orderlake.sources.tables import ParquetTable, SnapshotTable
from orderlake.sources.workspace import materialize, materialized, get_shared_folder
from orderlake.sources.writers import write_parquet
from tests.checks import row_counts, inject_task_failure, local_path, file_mtimes
from tests.samples import make_df


@pytest.fixture
def dated(spark):
    return make_df(
        spark,
        "id year month day",
        [(1, "2024", "03", "07"), (2, None, None, "a:b %41")],
    )


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table [1]"), DATE_PARTS)


def test_read_csv_with_defaults_header_and_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,sales\n2,"Say ""hi"", ok",14.62\n')
    raw_df = read_files(spark, "csv", str(tmp_path))
    assert raw_df.dtypes == [("_c0", "string"), ("_c1", "string"), ("_c2", "string")]
    assert raw_df.count() == 2
    assert row_counts(
        read_files(spark, "csv", str(tmp_path), {"header": True})
    ) == row_counts(raw_df)
    inferred_df = read_files(
        spark, "csv", str(tmp_path), {"header": True, "infer_schema": True}
    )
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("name", "string"),
        ("sales", "double"),
    ]
    assert row_counts(inferred_df) == {(2, 'Say "hi", ok', 14.62): 1}


def test_malformed_csv_line_does_not_affect_other_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text('id,name\n1,"open\n2,lid\n3,12" pan\n4\n')
    schema = StructType.fromDDL("id long, name string")
    df = read_files(spark, "csv", str(tmp_path), {"header": True}, schema)
    assert df.schema == schema
    assert row_counts(df) == Counter(
        [(1, "open"), (2, "lid"), (3, '12" pan'), (4, None)]
    )
    (tmp_path / "b.csv").write_text("name,id\nlid,5\n")
    with pytest.raises(ValueError, match="different headers"):
        read_files(spark, "csv", str(tmp_path), {"header": True}, schema)


@pytest.mark.parametrize(
    "mistake, error",
    [
        ({"file_format": "orc"}, ValueError),
        ({"file_format": None}, TypeError),
        ({"spark": "local"}, TypeError),
        ({"path": 7}, TypeError),
        ({"options": {"header": "yes"}}, TypeError),
        ({"options": {"heading": True}}, ValueError),
        ({"schema": "id int"}, TypeError),
    ],
)
def test_reader_validates_arguments(spark, mistake, error):
    with pytest.raises(error, match=next(iter(mistake))):
        read_files(
            **{"spark": spark, "file_format": "csv", "path": "anywhere"} | mistake
        )


@pytest.mark.parametrize(
    "mistake, error",
    [
        ({"mode": "replace"}, ValueError),
        ({"mode": 1}, TypeError),
        ({"rows": []}, TypeError),
        ({"partitioned": "yes"}, TypeError),
    ],
)
def test_writer_validates_arguments_before_writing(dated, tmp_path, mistake, error):
    with pytest.raises(error, match=next(iter(mistake))):
        write_parquet(**{"rows": dated, "path": str(tmp_path / "out")} | mistake)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "mode, rows_after", [("append", 3), ("overwrite", 1), ("ignore", 2)]
)
def test_write_modes(spark, table, mode, rows_after):
    write_parquet(spark.range(2), table.path, mode)
    write_parquet(spark.range(1), table.path, mode)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(5), table.path, "errorifexists")
    assert table.read().count() == rows_after


def test_partitions_by_date_only_when_requested_and_columns_exist(dated, tmp_path):
    write_parquet(dated, str(tmp_path / "asked"), partitioned=True)
    write_parquet(dated, str(tmp_path / "unasked"))
    write_parquet(dated.drop("day"), str(tmp_path / "dayless"), partitioned=True)
    assert {
        partition_dir.parent.name for partition_dir in tmp_path.glob("*/year=*")
    } == {"asked"}


def test_partition_values_round_trip(dated, table):
    table.overwrite(dated.repartition(4).unionAll(dated))
    stored_df = table.read()
    assert row_counts(stored_df) == row_counts(dated) + row_counts(dated)
    expected_partitions = set(row_counts(dated, *DATE_PARTS))
    assert (
        set(table.partitions())
        == set(table.partitions_of(stored_df))
        == expected_partitions
    )
    assert len(file_mtimes(table.path)) == 2


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    dated, table, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(dated)
    table.overwrite(dated.filter("id = 1"))
    assert row_counts(table.read(), "id") == {(1,): 1}
    table.overwrite(dated.limit(0))
    assert table.read().isEmpty() and table.read().columns == dated.columns


def test_writer_rejects_overwriting_its_source_table(dated, table):
    table.overwrite(dated)
    with pytest.raises(ValueError, match="refusing to overwrite"):
        write_parquet(
            table.read().distinct(), f"{table.path}/../a table [1]/", "overwrite"
        )
    assert row_counts(table.read()) == row_counts(dated)


def test_read_or_empty_falls_back_only_for_missing_table(dated, table):
    assert table.read_or_empty(dated.schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="missing columns: day"):
        table.append(dated.drop("day"))

    table.append(dated)
    extended_schema = dated.withColumn("note", F.lit("x")).schema
    with pytest.raises(ValueError, match="missing columns: note"):
        table.read_or_empty(extended_schema)
    assert row_counts(table.read_as(extended_schema), "id", "note") == Counter(
        [(1, None), (2, None)]
    )


def test_append_does_not_commit_output_of_killed_job(spark, dated, table, tmp_path):
    ParquetTable(spark, str(tmp_path / "task"), DATE_PARTS).append(dated)
    shutil.copytree(
        tmp_path / "task", f"{table.path}/_temporary/0/task_202501010600_0001_m_000000"
    )
    assert not table.exists()
    table.append(dated)
    assert row_counts(table.read()) == row_counts(dated)


def test_failed_partition_replacement_preserves_existing_files(dated, table):
    table.append(dated)
    mtimes_before = file_mtimes(table.path)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(inject_task_failure(table.read(), F.col("id") == 2))
    assert mtimes_before.items() <= file_mtimes(table.path).items()
    assert row_counts(table.read()) == row_counts(dated)


def test_swap_interrupted_after_delete_is_completed_on_next_access(dated, table):
    class FailingSwapTable(ParquetTable):
        def swap_in(self, stored, whole, emptied):
            shutil.rmtree(f"{self.path}/year=2024")
            raise OSError("made-up stop between the delete and the rename")

    table.append(dated)
    updated_df = table.read().filter("id = 1").withColumn("id", F.col("id") + 10)
    with pytest.raises(OSError, match="made-up"):
        FailingSwapTable(**vars(table)).replace_partitions(updated_df)
    assert row_counts(table.read(), "id") == Counter([(11,), (2,)])
    assert len(file_mtimes(str(local_path(table.path).parent))) == 2


def test_failed_snapshot_keeps_previous_version_current(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.publish(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        snapshots.publish(
            inject_task_failure(spark.range(0, 9, 1, 1), F.col("id") == 8)
        )
    assert (snapshots.versions(), snapshots.read().count()) == ([1], 3)
    snapshots.publish(spark.range(5))
    assert (snapshots.versions(), snapshots.read().count()) == ([1, 2], 5)


def test_compaction_merges_small_layers_without_rewriting_larger_ones(spark, tmp_path):
    sum_expr = F.sum("n").alias("n")
    totals_table = LayeredTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(sum_expr)
    )
    totals_table.add(
        spark.range(0, 100_000, 1, 1).withColumn("n", F.xxhash64("id") % 1000), 0
    )
    [base_layer] = totals_table.layers()
    base_mtimes = file_mtimes(base_layer.folder)
    small_df = make_df(spark, "id n", [(-1, 1)])
    for batch_id in (1, 2, 2, 3, 4, 5, 6):
        totals_table.add(small_df, batch_id)
    with pytest.raises(Exception, match="made-up failure"):
        totals_table.add(
            inject_task_failure(small_df.repartition(1), F.col("n") == 1), 7
        )

    assert row_counts(totals_table.read().filter("id < 0")) == {(-1, 6): 1}
    assert [layer[:2] for layer in totals_table.layers()] == [
        (0, 0),
        (1, 4),
        (5, 5),
        (6, 6),
    ]
    assert (
        file_mtimes(base_layer.folder) == base_mtimes
        and len(file_mtimes(str(tmp_path))) == 4
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = local_path(get_shared_folder(spark))
    assert local_path(materialize(spark.range(3)).inputFiles()[0]).is_relative_to(
        shared_dir
    )
    with materialized(spark.range(3)) as df:
        data_file = local_path(df.inputFiles()[0])
        assert df.count() == 3
    assert shared_dir.exists() and not data_file.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
