"""Tests for reading the landing directory. All exports, valid or corrupted, are synthetic."""

import random
import re
from collections import Counter

import pytest
from orderlake.quality.inference import profile_type_inference
from orderlake.sources.csv_records import csv_records
from orderlake.sources.readers import read_files
from tests.checks import row_counts, local_path
from tests.samples import make_line, edge_case_rows, table

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'


def parse_reference_records(content: str) -> list[tuple[int, str]]:
    """Parse CSV content sequentially into (starting line number, record text) pairs."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", content.removeprefix("\N{BYTE ORDER MARK}"))
    record_pattern = re.compile(",".join([FIELD_PATTERN] * (lines[0].count(",") + 1)))

    def join_lines(start: int, end: int) -> str:
        return re.sub(r"\r?\n\Z", "", "".join(lines[start : end + 1]))

    records, start = [], 0
    while start < len(lines):
        valid_ends = (
            end
            for end in range(start, len(lines))
            if record_pattern.fullmatch(join_lines(start, end))
        )
        end = next(valid_ends, start)
        records += (
            [(start + 1, join_lines(start, end))] if join_lines(start, end) else []
        )
        start = end + 1
    return records


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_csv_records_match_sequential_reference_parser(
    spark, settings, tmp_path, split_bytes
):
    rng = random.Random(1)
    lines = ["a,b", "a", "", '"a', 'a,"b', 'b"', 'a",b', '"']
    lines += ['a","b', 'a","b', '"a","b"', 'a""b', 'a"b']
    contents = {}
    for file_index in range(12):
        line_endings = [["\n"], ["\r\n"], ["\n", "\r\n"]][file_index % 3]
        body = "".join(rng.choice(line_endings) + rng.choice(lines) for _ in range(150))
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        contents[f"{file_index}.csv"] = f"{bom}x,y{body}" + rng.choice(
            ["", "\r", "\n", "\n\r"]
        )
    contents["chain.csv"] = (
        'x,y\n"' + '\n","' * 5 + '\na,"' + '\n",""' * 3 + '\n,"' * 250
    )
    contents["long.csv"] = (
        'x,y\na,"open\n' + "a,b\n" * 200 + 'closed"\na,"never closed\na,b'
    )
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    split_config = {"maxPartitionBytes": split_bytes, "openCostInBytes": "0"}
    settings({f"spark.sql.files.{name}": value for name, value in split_config.items()})
    with csv_records(spark, [str(tmp_path)]) as result:
        records = result.records.collect()
    assert Counter(
        (local_path(r.file_path).name, r.line_no, r.text) for r in records
    ) == Counter(
        (name, *record)
        for name, content in contents.items()
        for record in parse_reference_records(content)
    )
    assert result.count == len(records)


def test_type_inference_scans_all_files_and_reports_dropped_zeros(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Row ID,Postal Code,Sales,City\n1,007,1.5,1\n2,,2.50,2\n"
    )
    (tmp_path / "b.csv").write_text(
        'Row ID,Postal Code,Sales,City\n3,120,3.5,"Ely\nNorth"\n'
    )
    raw_df = read_files(
        spark, "csv", str(tmp_path), {"header": True, "infer_schema": False}
    )
    profile_df = profile_type_inference(raw_df)
    assert sorted(profile_df.collect()) == [
        ("City", "string", "string", 3, 0),
        ("Postal Code", "string", "int", 2, 1),
        ("Row ID", "string", "int", 3, 0),
        ("Sales", "string", "double", 3, 1),
    ]
    spark_inferred_df = spark.read.csv(
        str(tmp_path), header=True, inferSchema=True, multiLine=True
    )
    assert row_counts(profile_df, "column_name", "inferred_type") == Counter(
        spark_inferred_df.dtypes
    )
