"""Uploads from the branch shops. All of them, sound or corrupted, are made up for the test."""

import csv

import pytest

from orderlake.schema import FIELDS
from orderlake.uploads import queries, records
from orderlake.uploads.parsing import split_uploads
from tests.checks import row_counts
from tests.samples import CSV_RECORD, EDGE_CASE_UPLOADS, table, make_uploads


def test_a_large_upload_gives_the_same_lines_in_blocks(spark):
    files = table(spark, "csv_uploads", make_uploads(*EDGE_CASE_UPLOADS))
    whole = split_uploads(files)
    in_blocks = split_uploads(files, large_bytes=10, block=2)
    assert sorted(in_blocks.collect()) == sorted(whole.collect())


def test_salvage_recovers_fields_under_their_own_names(spark):
    broken = [
        "Sales,Order ID,City",
        "1,SO-1,Ely",
        "2,SO-2",
        "3,SO-3,Ely,surplus",
        '4,SO-4,Ely 12" North',
        '5,SO-5,"Ely, cut o',
        '6,"SO \\"6\\", b",Ely',
    ]
    files = table(
        spark,
        "csv_uploads",
        make_uploads("\n".join(broken), f'"open\n{CSV_RECORD}', None),
    )
    salvaged = records.salvage_lines(files).orderBy("upload_id", "line_no")
    assert salvaged.select(
        "reason", "sales", "order_id", "city", "recovered_fields"
    ).collect() == [
        ("too_few_fields", "2", "SO-2", None, 2),
        ("too_many_fields", "3", "SO-3", "Ely", 3),
        ("bad_quotes", "4", "SO-4", 'Ely 12" North', 3),
        ("bad_quotes", "5", "SO-5", "Ely, cut o", 3),
        ("bad_quotes", "6", 'SO "6", b', "Ely", 3),
        ("bad_header", "9", "SO-1", "Ely", 16),
    ]


def test_salvage_covers_the_quarantine_and_invents_no_value(spark, test_data):
    folder = str(test_data / "sf0.01")
    salvaged = queries.csv_broken_line_salvage(spark, folder)
    rejected = queries.csv_malformed_quarantine(spark, folder).filter("line_no > 1")
    assert row_counts(salvaged, *rejected.columns) == row_counts(rejected)

    miscounted = salvaged.filter("reason LIKE 'too_%'").collect()
    assert miscounted
    for row in miscounted:
        assert {row[name] for name in FIELDS} <= {
            None,
            *next(csv.reader([row.raw_line])),
        }


def test_salvage_of_no_uploads(spark, empty_tables):
    assert queries.csv_broken_line_salvage(spark, empty_tables).isEmpty()


def test_reading_by_position_checks_its_arguments(spark):
    with pytest.raises(TypeError, match="uploads"):
        records.read_by_position("a folder")
    with pytest.raises(TypeError, match="width"):
        records.read_by_position(table(spark, "csv_uploads", []), "16")
