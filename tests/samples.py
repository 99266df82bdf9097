"""Sample data and helpers for the tests. All names, orders and corrupted files are synthetic."""

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import DATE_PARTS, RAW_HEADER, RAW_NAMES, TEXT_FIELDS

TIMESTAMP_TYPE = pa.timestamp("us")
LINES_SCHEMA = pa.schema(
    [
        ("row_id", "int64"),
        *[(name, "string") for name in TEXT_FIELDS],
        ("file_id", "int64"),
    ]
)
SCHEMAS = {
    "order_lines": LINES_SCHEMA,
    "order_lines_next": LINES_SCHEMA.append(pa.field("discount", "string")),
    "order_history": pa.schema(
        [
            ("order_id", "string"),
            ("order_date", "date32"),
            ("shipment_date", "date32"),
            ("shipment_mode", "string"),
            ("city", "string"),
            ("path_file", "string"),
            ("execution_datetime", TIMESTAMP_TYPE),
            *[(part, "string") for part in DATE_PARTS],
        ]
    ),
    "landing_files": pa.schema(
        [("file_id", "int64"), ("file_name", "string"), ("landed_at", TIMESTAMP_TYPE)]
    ),
    "csv_uploads": pa.schema(
        [
            ("upload_id", "int64"),
            ("file_name", "string"),
            ("landed_at", TIMESTAMP_TYPE),
            ("content", "string"),
        ]
    ),
}

CSV_HEADER = ",".join(RAW_HEADER)
CSV_RECORD = "1,SO-1,30/12/2024,02/01/2025,Regular,CU-1,Ann Lee,Home,Avia,Ely,007,P1,Bar,Jars,Jar,9"


def make_line(row_id: int | None = 1, **overrides) -> dict:
    """Return a valid raw order line, with optional field overrides."""
    return {
        "row_id": row_id,
        "order_id": "SO-1",
        "order_date": "30/12/2024",
        "ship_date": "02/01/2025",
        "ship_mode": "Regular",
        "customer_id": "CU-1",
        "customer_name": "Ann Lee",
        "segment": "Home",
        "country": "Avia",
        "city": "Ely",
        "postal_code": "007",
        "product_id": "P1",
        "category": "Bar",
        "sub_category": "Jars",
        "product_name": "Jar",
        "sales": "12.50",
        "file_id": 1,
    } | overrides


def make_stored_header(**overrides) -> dict:
    """Return the golden sales row for :func:`make_line`, with optional column overrides."""
    return {
        "order_id": "SO-1",
        "order_date": date(2024, 12, 30),
        "shipment_date": date(2025, 1, 2),
        "shipment_mode": "Regular",
        "city": "Ely",
        "path_file": "/old/silver",
        "execution_datetime": datetime(2024, 12, 31, 6),
        "year": "2024",
        "month": "12",
        "day": "30",
    } | overrides


def make_uploads(*contents: str | None) -> list[dict]:
    metadata = {"file_name": "till.csv", "landed_at": datetime(2025, 1, 1)}
    return [
        metadata | {"upload_id": n, "content": text}
        for n, text in enumerate(contents, start=1)
    ]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named archived table."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def make_extract(
    spark: SparkSession, rows: list[dict], table_name: str = "order_lines"
) -> DataFrame:
    """Create a DataFrame of raw order lines with a ``file_path`` column."""
    return table(spark, table_name, rows).withColumn("file_path", F.lit("memory"))


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def write_landing_csv(landing_dir: str, file_name: str, rows: list[dict]) -> None:
    """Write raw order lines to the landing directory in the source system's CSV export format."""
    directory = Path(landing_dir.removeprefix("file:"))
    directory.mkdir(parents=True, exist_ok=True)
    fields = [name for name in RAW_NAMES if name in rows[0]]
    with open(directory / file_name, "w", encoding="utf-8", newline="") as csv_file:
        csv.DictWriter(csv_file, fields, extrasaction="ignore").writerows(
            [RAW_NAMES, *rows]
        )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all archived tables as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


EDGE_CASE_VALUES = {
    "order_id": [None, "", " ", "so-1", *[f"SO-{n}" for n in range(1, 25)]],
    "order_date": [
        *[None, "", "//", "n/a", "8/1/2024", "8/12/2024", "2024-01-08", " 30/12/2024"],
        *["30/12/2024 00:00", "30/12/2024\n", "12/30/2024", "31/02/2024", "01/01/0000"],
        *[
            "123/012/24",
            "01/01/1900",
            "31/12/2099",
            "30/09/2023",
            "29/02/2024",
            "30/11/2024",
        ],
        *[
            "01/12/2024",
            "02/12/2024",
            "17/12/2024",
            "26/12/2024",
            "27/12/2024",
            "01/01/2025",
        ],
        *["01/01/" + "2" * 300, "%" * 81 + "/1/2024"],
    ],
    "ship_date": [None, "", "tbd", "01/12/2024", "31/12/2024"],
    "ship_mode": [None, "", "regular", "Express"],
    "customer_id": [None, "", "  ", *[f"CU-{n}" for n in range(2, 12)]],
    "customer_name": [
        *[
            None,
            "",
            " ",
            "Cher",
            "Mary Jo Lee",
            " Bob  Ray",
            "ANN\N{NO-BREAK SPACE}LEE",
        ],
        *[
            "Zo\xeb",
            "Zoe\N{COMBINING DIAERESIS}",
            "\N{GRINNING FACE}",
            "\N{FULLWIDTH TILDE}",
        ],
    ],
    "segment": [None, "", "Trade"],
    "country": [None, "Borea"],
    "city": [None, "", "ELY", "Ely ", "Ely, Upper"],
    "postal_code": [None, "", "7", "AB 1"],
    "product_id": [None, "", "P2", "P3", "P4", "P10"],
    "category": [None, "Garden"],
    "sub_category": [None, "Pots"],
    "product_name": [
        None,
        'Say "hi", ok',
        "in\\out\\",
        "two\nlines",
        "cr\r\nlf\r",
        '"',
        " # ",
    ],
    "sales": [
        *[
            None,
            "",
            " 12.50 ",
            "1250E-2",
            "12,50",
            "$12.50",
            "12d",
            "NaN",
            "Infinity",
            "1e999",
        ],
        *["0x1p3", "12.5\n", "-3.25", "-0.00", ".5", "+7.", "300"],
    ],
}

EDGE_CASE_UPLOADS = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    f"\n{CSV_RECORD}\n",
    CSV_HEADER,
    f"{CSV_HEADER}\r",
    f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n{CSV_RECORD}\r\n\r\n{CSV_RECORD}\r\r\n{CSV_RECORD}\r",
    f'{CSV_HEADER.upper()}\n{CSV_RECORD},extra\n1,SO-2\n"open,{CSV_RECORD}\n{CSV_RECORD}"\n',
    f"{CSV_HEADER},order-id,File Path,Qty.Sold,\xc9quipe,\n{CSV_RECORD},a,b,c,d,\n",
    f'"Row ID,{CSV_HEADER}\n{CSV_RECORD}\n',
    "\n".join(
        ",".join(f'"{f}"' for f in row.split(",")[::-1])
        for row in (CSV_HEADER, CSV_RECORD)
    ),
    CSV_HEADER + "\n" + CSV_RECORD.replace("Ann Lee", '"' + 'A ""b"", ' * 5000 + '"'),
    CSV_HEADER + "\n" + "," * 15 + "\n" + ",".join(['""'] * 16),
    "a,b,c,d,e,f,g\n+007,2147483648,9223372036854775808, 1 ,1e999,,1.\n"
    '-2147483648,1,1,1,1,"",x\n',
    "only\n\n1\n",
    "\r\n".join(
        [
            CSV_HEADER,
            CSV_RECORD.replace("Jar,", '"two\r\n\r\nlines",'),
            f"A{CSV_RECORD}",
        ]
    ),
    "\n".join(
        [
            CSV_HEADER,
            CSV_RECORD.replace("Jar,", f'"\n{CSV_RECORD}\n",'),
            CSV_RECORD,
            "\r",
        ]
    ),
]


def edge_case_rows() -> dict[str, list[dict]]:
    """Return rows per table with nulls, duplicates, conflicts, resent files and invalid values."""
    rng = random.Random(7)

    def make_random_line(row_ids: range, file_ids: list[int]) -> dict:
        overrides = {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.6
        }
        return make_line(
            rng.choice([None, *row_ids]), file_id=rng.choice(file_ids), **overrides
        )

    lines = [make_random_line(range(150), [1, 2, 3, 4, 5, 99]) for _ in range(300)]
    lines += [
        make_line(500, **{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    lines += lines[:20] + [{"file_id": 2}] * 2 + [make_line(501, file_id=3)] * 150
    resent_lines = [row for row in lines if row["file_id"] == 2]
    lines += [row | {"file_id": 6} for row in resent_lines]
    lines += [row | {"file_id": 7} for row in resent_lines[:9]]

    next_lines = [make_random_line(range(100, 220), [0, 20, 21]) for _ in range(80)]
    next_lines += [row | {"file_id": 20} for row in lines[:40] * 2] + [
        make_line(501, file_id=21)
    ] * 160
    next_lines = [
        row | {"discount": rng.choice([None, "", "0.25"])} for row in next_lines
    ]

    run_times = [
        datetime(2024, 6, 30, 6),
        datetime(2024, 7, 1),
        datetime(2024, 9, 29, 2, 30),
    ]
    date_overrides = [
        {},
        {"order_date": None, "year": None, "month": None, "day": None},
        {"order_date": None, "month": "01", "day": "08"},
        {"order_date": date(1900, 1, 1), "year": "1900", "month": "01", "day": "01"},
        {"order_date": date(2024, 11, 30), "month": "11"},
    ]
    history = [
        make_stored_header(
            order_id=rng.choice([*EDGE_CASE_VALUES["order_id"], "SO-1", "gone"]),
            shipment_date=rng.choice(
                [None, date(2024, 12, 1), *[date(2025, 1, 2)] * 2]
            ),
            city=rng.choice(["Ely", "Ely", None, ""]),
            path_file=rng.choice(["/old/silver", "/Moved lake/silver"]),
            execution_datetime=rng.choice(run_times),
            **rng.choice(date_overrides),
        )
        for _ in range(120)
    ]
    history += history[:10] + [
        make_stored_header(execution_datetime=run_time) for run_time in run_times
    ]

    arrival_times = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 4, 1, 6),
        datetime(2024, 9, 30, 23),
        datetime(2024, 12, 1, 5, 59),
        datetime(2025, 1, 1, 5),
        datetime(2024, 12, 31),
        datetime(2025, 1, 1, 6),
        datetime(2024, 5, 1),
    ]
    landing_files = [
        {"file_id": n, "file_name": f"orders_{n // 2}.csv", "landed_at": landed_at}
        for n, landed_at in enumerate(arrival_times, start=1)
    ]
    return {
        "order_lines": lines,
        "order_lines_next": next_lines,
        "order_history": history,
        "landing_files": landing_files,
        "csv_uploads": make_uploads(*EDGE_CASE_UPLOADS),
    }
