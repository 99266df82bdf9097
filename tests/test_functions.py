"""Unit tests for column expressions."""

import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from orderlake.functions import csv_text, dates, keys, names, numbers, text
from orderlake.periods import Span
from tests.checks import row_counts
from tests.samples import make_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(column_fn, values) -> dict:
        df = make_df(spark, "text", [(value,) for value in values])
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return evaluate_expression


@pytest.mark.parametrize("ansi, policy", [("true", "EXCEPTION"), ("false", "LEGACY")])
def test_strict_date_accepts_only_valid_zero_padded_dates(
    evaluate, settings, ansi, policy
):
    settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.legacy.timeParserPolicy": policy}
    )
    valid = {"08/11/2017": date(2017, 11, 8), "29/02/2024": date(2024, 2, 29)}
    invalid = [
        *[
            "8/1/2017",
            "31/02/2017",
            "29/02/1900",
            "13/13/2017",
            "00/01/2017",
            "01/01/0000",
        ],
        *[
            "",
            None,
            "2017-01-02",
            "08/11/2017 10:00",
            " 08/11/2017",
            "08/11/2017\n",
            "08/11/20171",
        ],
    ]
    assert evaluate(dates.strict_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_extracts_raw_and_padded_date_parts(evaluate):
    cases = {
        "30/12/2024": (["2024", "12", "30"], ["2024", "12", "30"]),
        "31/02/2024": (["2024", "02", "31"], ["2024", "02", "31"]),
        "8/1/2024": (["2024", "1", "8"], ["2024", "01", "08"]),
        "123/4/5/6": (["5", "4", "123"], ["5", "04", "123"]),
        "2024-01-08": ([None, None, "2024-01-08"], [None, None, None]),
        " 8/01/2024 00:00": (["2024 00:00", "01", " 8"], [None, "01", None]),
        "//": ([None] * 3, [None] * 3),
        None: ([None] * 3, [None] * 3),
    }

    def extract_raw_and_padded(col):
        variants = dates.extract_raw_date_parts(col), dates.extract_padded_date_parts(
            col
        )
        return F.struct(*[F.array(*parts.values()) for parts in variants])

    assert evaluate(extract_raw_and_padded, cases) == cases


def test_lenient_date_parsing_prefers_day_first(evaluate):
    cases = {
        "8/1/2024": date(2024, 1, 8),
        " 2024-1-08 00:00 ": date(2024, 1, 8),
        "12/30/2024": date(2024, 12, 30),
        "31/02/2024": None,
        "8/1/24": None,
    }
    assert (
        evaluate(
            lambda col: F.coalesce(*dates.parse_date_candidates(col).values()), cases
        )
        == cases
    )


def test_run_times_are_stored_in_utc(spark):
    local_time = datetime(2025, 1, 1, 8, tzinfo=timezone(timedelta(hours=2)))
    timestamp_cols = [
        dates.utc_timestamp(run_time)
        for run_time in (local_time, datetime(2025, 1, 1, 6))
    ]
    assert set(spark.range(1).select(timestamp_cols).first()) == {
        datetime(2025, 1, 1, 6)
    }


def test_finite_number_is_stricter_than_cast(evaluate):
    valid = {
        "12.50": 12.5,
        " 12.50 ": 12.5,
        "1250E-2": 12.5,
        "-3": -3.0,
        ".5": 0.5,
        "+7.": 7.0,
    }
    invalid = [
        "12x",
        "12d",
        "12,50",
        "$12",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1\n",
        "",
        None,
    ]
    assert evaluate(numbers.finite_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_lenient_amount_parsing_rejects_thousands_separator(evaluate):
    cases = {
        "12,50": 12.5,
        " $-4.57": -4.57,
        "\N{EURO SIGN} 3": 3.0,
        "9.5 net": 9.5,
        "1,250": None,
    }
    actual = evaluate(
        lambda col: F.coalesce(*numbers.parse_amount_candidates(col).values()), cases
    )
    assert actual == cases


def test_narrowest_type_handles_boundary_values(evaluate):
    cases = {
        "+007": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        " 1 ": "double",
        "1e3": "double",
        "1 2": "string",
    }
    actual = evaluate(numbers.narrowest_type, cases)
    assert {
        value: numbers.TYPE_WIDENING_ORDER[index] for value, index in actual.items()
    } == cases


def test_split_part_keeps_empty_tokens_and_returns_null_when_out_of_range(evaluate):
    cases = {
        "Ann Lee": ["Ann", "Lee"],
        "Mary Jo Lee": ["Mary", "Jo"],
        "Cher": ["Cher", None],
        " Bob  Ray": ["", "Bob"],
        None: [None, None],
    }
    actual = evaluate(
        lambda col: F.array(*[text.split_part(col, " ", n) for n in (0, 1)]), cases
    )
    assert actual == cases


def test_snake_case_is_consistent_for_column_names_and_values(evaluate):
    cases = {
        "Sub-Category": "sub_category",
        " Row  ID": "_row__id",
        "Qty.Sold": "qty.sold",
    }
    assert {name: names.to_snake_case(name) for name in cases} == cases
    assert evaluate(names.snake_case_text, cases) == cases


def test_csv_fields_round_trip_and_malformed_lines_are_null(evaluate):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = [["a", "", " b "], ['Say "hi", ok', "x\\"], ["", ""], ['",' * 50_000]]
    cases = {to_csv_line(fields): fields for fields in records}
    cases |= dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b'])
    actual = evaluate(
        lambda line: F.transform(csv_text.split_fields(line), csv_text.unquote), cases
    )
    assert actual == cases


def test_fingerprint_distinguishes_values_shifted_between_columns(spark):
    pairs = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("x", ""),
        ("a", "bc"),
        ("ab", "c"),
        (None, None),
    ]
    fingerprints_df = make_df(spark, "a b", pairs * 2).select(
        keys.fingerprint(["a", "b"])
    )
    assert sorted(row_counts(fingerprints_df).values()) == [2] * len(pairs)


def test_matches_any_key_treats_values_as_literals(spark):
    target_keys = [("it's", "\\"), (None, "') OR true OR ('")]
    df = make_df(spark, "a b", [*target_keys, ("it's", None), ("other", "\\")])
    assert set(
        row_counts(df.filter(keys.matches_any_key(["a", "b"], target_keys)))
    ) == set(target_keys)
    assert df.filter(keys.matches_any_key(["a"], [])).isEmpty()


def test_span_is_inclusive_and_rejects_end_before_start():
    assert Span(date(2024, 2, 28), date(2024, 3, 1)).extended_back(2).days == 5
    with pytest.raises(ValueError, match="before it starts"):
        Span(date(2024, 3, 1), date(2024, 2, 28))
