"""Split CSV files into records with one grammar, regardless of file size and line endings.

Lines end with LF or CRLF, and line 1 is the header. Parsing from the top, a record may span lines
inside quotes if it is well-formed and has as many fields as the header. Every other non-empty
line is a separate record, so a stray or unclosed quote corrupts only its own line.

Spark's CSV reader supports quoted line breaks only by assigning each file to a single task. This
module reads the files as splittable text instead. A multiline record runs from one line with an
odd quote count to the next, so a few counts per line determine the record boundaries. Only those
counts and the text of multiline records are shuffled, and no window is larger than an input split.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.csv_text import split_fields, unquote
from orderlake.functions.text import null_if_empty
from orderlake.operators.columns import with_column_computed_once
from orderlake.operators.skew import limit_broadcast_by_row_count
from orderlake.session import preferring
from orderlake.sources import files
from orderlake.sources.sizing import task_sizing
from orderlake.sources.workspace import materialized

PersistFn = Callable[[DataFrame], DataFrame]

_BLOCK_KEY = ["file_path", "block"]
_LINE_KEY = ["file_path", "line_no"]
_RECORD_COLUMNS = ["file_path", "width", "line_no", "text"]

# Spark's default open cost of 4 MB per file would pack only a few small files into each task.
_TEXT_SETTINGS = {"spark.sql.files.openCostInBytes": "4k"}


@dataclass(frozen=True)
class CsvRecords:
    """Headers and records parsed from a set of CSV files.

    ``headers`` holds each file's ``file_path`` and header ``names``, which are null if line 1 is
    empty, malformed or rejected; such files have no multiline records. ``records`` holds every
    record, including line 1, with its ``file_path``, the header's ``width``, its first
    ``line_no``, its ``text`` and its ``fields`` (not yet unquoted; null for a malformed record).
    ``count`` is the number of records, derived from line counts alone.
    """

    headers: DataFrame
    records: DataFrame
    count: int


@contextmanager
def csv_records(
    spark: SparkSession,
    paths: list[str],
    accepts: Callable[[Column], Column] = F.isnotnull,
) -> Iterator[CsvRecords]:
    """Read the files under ``paths`` once. The result is valid until the context exits.

    ``accepts`` is a predicate on a header's column names that determines whether it is valid.
    """
    with files.bulk_listing(spark):
        text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        with preferring(spark, _TEXT_SETTINGS), task_sizing(text_df):
            raw_lines = persist(_with_line_metadata(text_df))
        stack.enter_context(task_sizing(raw_lines))
        blocks = persist(
            _with_header_names(
                limit_broadcast_by_row_count(persist(_blocks(raw_lines))),
                raw_lines,
                accepts,
            )
        )
        lines = _with_line_numbers(
            raw_lines, limit_broadcast_by_row_count(blocks.drop("names"))
        )
        totals = blocks.agg(
            F.sum("filled"), F.sum(F.when(F.isnotnull("names"), F.col("odd")))
        )
        record_count, odd_quote_line_count = (total or 0 for total in totals.first())

        records = lines
        if odd_quote_line_count:
            records, multiline_records = _merge_multiline_records(lines, persist)
            record_count -= (
                multiline_records.agg(F.sum("further_lines")).first()[0] or 0
            )
        records = _with_fields(records.filter("text != ''").select(*_RECORD_COLUMNS))
        yield CsvRecords(
            blocks.filter("block = 0").select("file_path", "names"),
            records,
            record_count,
        )


def _with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` by splitting each record's text.

    Many exports quote every field, so such records use a plain split as a fast path unless a field
    contains a quote.
    """
    text = F.col("text")
    byte_length = F.octet_length(text)
    inner_text = text.cast("binary").substr(F.lit(2), byte_length - 2).cast("string")
    is_enclosed = text.startswith('"') & text.endswith('"') & (byte_length > 1)
    records = records.withColumn("cut", F.when(is_enclosed, F.split(inner_text, '","')))
    fields = F.when(~F.array_join("cut", "").contains('"'), F.col("cut"))
    return with_column_computed_once(
        records, "fields", fields.otherwise(split_fields(text))
    ).drop("cut")


def _with_line_metadata(text_df: DataFrame) -> DataFrame:
    def count_occurrences(character: str) -> Column:
        return F.size(F.split("value", character)) - 1

    value = F.col("value")
    # A line inside a quoted field cannot start the way a quoted value does.
    is_quoted = (
        value.startswith('"') & ~value.startswith('""') & ~value.startswith('",')
    )
    return text_df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.octet_length("value").alias("bytes"),
        (~F.col("value").isin("", "\r")).alias("filled"),
        count_occurrences(",").alias("commas"),
        (count_occurrences('"') % 2 == 1).alias("odd"),
        (is_quoted | F.replace("value", F.lit('""')).contains('"')).alias("undoubled"),
        is_quoted.alias("quoted"),
    )


def _blocks(raw_lines: DataFrame) -> DataFrame:
    """Return each file split's first and last position and the number of lines preceding it."""
    blocks = raw_lines.groupBy(*_BLOCK_KEY, "file_size").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum(F.col("bytes") + 1).alias("bytes"),
        F.count_if("filled").alias("filled"),
        F.count_if("odd").alias("odd"),
        F.sum(F.when(F.col("quoted"), 1).otherwise(-1)).alias("mostly_quoted"),
        F.max_by(~F.col("filled") & (F.col("bytes") == 1), "position").alias(
            "ends_in_bare_cr"
        ),
    )
    file_window = Window.partitionBy("file_path")
    # The byte total counts a trailing LF even if it is missing, and omits any BOM, which Spark skips.
    lacks_trailing_lf = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(
        -1, 2
    )
    lines_before = F.sum(F.col("last") - F.col("first") + 1).over(
        _preceding_blocks_window()
    )
    blocks = blocks.withColumns(
        {
            "before": F.coalesce(lines_before, F.lit(0)),
            "mostly_quoted": F.sum("mostly_quoted").over(file_window) > 0,
            "cut_off": lacks_trailing_lf
            & (F.col("block") == F.max("block").over(file_window)),
        }
    )
    non_empty_count = F.col("filled") + (
        F.col("cut_off") & F.col("ends_in_bare_cr")
    ).cast("long")
    return blocks.withColumn("filled", non_empty_count).drop(
        "file_size", "bytes", "ends_in_bare_cr"
    )


def _with_line_numbers(raw_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``text``, the line without its terminator. A bare CR is kept as data."""
    value = F.col("value")
    has_crlf = value.endswith("\r") & ~(
        F.col("cut_off") & (F.col("position") == F.col("last"))
    )
    return raw_lines.join(blocks.drop("filled", "odd"), _BLOCK_KEY).withColumns(
        {
            "line_no": F.col("before") + F.col("position") - F.col("first") + 1,
            "text": F.when(has_crlf, F.left(value, F.length(value) - 1)).otherwise(
                value
            ),
        }
    )


def _with_header_names(blocks: DataFrame, raw_lines: DataFrame, accepts) -> DataFrame:
    first_lines = _with_line_numbers(raw_lines.filter("block = 0"), blocks).filter(
        "position = first"
    )
    names = F.transform(split_fields(null_if_empty(F.col("text"))), unquote)
    headers = with_column_computed_once(first_lines, "names", names).filter(
        accepts(F.col("names"))
    )
    headers = headers.select("file_path", "names", F.size("names").alias("width"))
    return blocks.join(headers, "file_path", "left")


def _find_odd_quote_lines(lines: DataFrame, persist: PersistFn) -> DataFrame:
    """Return the lines with an odd quote count, with their sequence ``number`` within the file.

    Two consecutive such lines delimit a valid record if ``opens`` of the first equals ``needs`` of
    the second. Both are field counts, minus the fields that all preceding even-quote lines would
    add if they were inside quotes. Lines that add the file's default count are not parsed; their
    contribution is derived from line numbers.
    """

    def count_fields(*parts: Column | str) -> Column:
        return F.array_size(split_fields(F.concat(*parts)))

    quote = F.lit('"')
    is_odd = F.col("odd")
    width = F.col("width")
    default_added = F.when(F.col("mostly_quoted"), width).otherwise(0)
    # A line that cannot be inside quotes adds enough fields to invalidate any enclosing record.
    fields_added = F.when(is_odd, 0).otherwise(
        F.coalesce(count_fields(quote, "text", quote) - 1, width)
    )
    atypical_lines = lines.filter("if(mostly_quoted, odd OR NOT quoted, undoubled)")
    line_stats = atypical_lines.filter("line_no > 1 AND width IS NOT NULL").select(
        *_BLOCK_KEY,
        "line_no",
        "odd",
        F.when(is_odd, count_fields("text", quote)).alias("opens"),
        F.when(is_odd, width + 1 - count_fields(quote, "text")).alias("needs"),
        (fields_added - default_added).alias("adds"),
        (default_added * F.col("line_no")).alias("usually_added"),
    )
    line_stats = persist(line_stats)
    line_stats = _with_preceding_block_totals(
        line_stats, odd_before=(F.count_if("odd"), F.sum), added=(F.sum("adds"), F.sum)
    )
    cumulative_added = (
        F.col("usually_added")
        + F.zeroifnull("added")
        + F.sum("adds").over(_block_window())
    )
    sequence_no = F.zeroifnull("odd_before") + F.count_if("odd").over(_block_window())
    odd_quote_lines = line_stats.withColumns(
        {"added": cumulative_added, "number": sequence_no}
    ).filter("odd")
    return odd_quote_lines.selectExpr(
        *_BLOCK_KEY,
        "line_no",
        "number",
        "opens - added AS opens",
        "needs - added AS needs",
    )


def _find_multiline_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Return the first and last line of each multiline record as ``start`` and ``line_no``."""
    opening_lines = odd_quote_lines.selectExpr(
        "file_path", "number + 1 AS number", "opens AS needs", "line_no AS start"
    )
    candidate_spans = odd_quote_lines.join(
        opening_lines, ["file_path", "number", "needs"]
    )
    # A line that closes a record cannot open the next, so keep every other span in a chain.
    chained_starts = candidate_spans.selectExpr(
        "file_path", "line_no AS start", "true AS chained"
    )
    spans = candidate_spans.join(chained_starts, ["file_path", "start"], "left")
    spans = spans.withColumn("head", F.when(F.isnull("chained"), F.col("number")))
    spans = _with_preceding_block_totals(spans, last_head=(F.max("head"), F.max))
    chain_head = F.coalesce(F.max("head").over(_block_window()), "last_head")
    return spans.withColumn("link", F.col("number") - chain_head).filter("link % 2 = 0")


def _with_preceding_block_totals(
    df: DataFrame, **aggregates: tuple[Column, Callable[[str], Column]]
) -> DataFrame:
    """Add aggregates over the preceding blocks of the same file.

    Each keyword maps an output column to a per-block aggregate and a function to combine blocks.
    """
    per_block = df.groupBy(*_BLOCK_KEY).agg(
        *[block_agg.alias(name) for name, (block_agg, _) in aggregates.items()]
    )
    preceding_totals = {
        name: combine(name).over(_preceding_blocks_window())
        for name, (_, combine) in aggregates.items()
    }
    return df.join(per_block.withColumns(preceding_totals), _BLOCK_KEY)


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")


def _preceding_blocks_window() -> WindowSpec:
    file_window = Window.partitionBy("file_path").orderBy("block")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_multiline_records(
    lines: DataFrame, persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Merge the lines of multiline records and return all records and the multiline subset."""
    span_line_no = F.explode(F.sequence("start", "line_no")).alias("line_no")
    span_keys = _find_multiline_spans(
        persist(_find_odd_quote_lines(lines, persist))
    ).select("file_path", "start", span_line_no)
    span_keys = limit_broadcast_by_row_count(persist(span_keys))

    # Lines of a multiline record rarely look complete, so most lines join only a very small table.
    is_fragment = F.expr("width IS NOT NULL AND (odd OR commas < width - 1)")
    fragments = persist(lines.filter(is_fragment))
    complete_lines = lines.filter(~is_fragment)
    unmatched_keys = persist(span_keys.join(fragments, _LINE_KEY, "anti"))
    span_lines = fragments.join(span_keys, _LINE_KEY)
    standalone_fragments = fragments.join(span_keys, _LINE_KEY, "anti")
    if not unmatched_keys.isEmpty():
        unmatched_keys = limit_broadcast_by_row_count(unmatched_keys)
        span_lines = span_lines.unionByName(
            complete_lines.join(unmatched_keys, _LINE_KEY)
        )
        complete_lines = complete_lines.join(unmatched_keys, _LINE_KEY, "anti")

    parts = F.col("parts")
    leading_values = F.slice(parts["value"], 1, F.size(parts) - 1)
    values = F.array_append(leading_values, F.element_at(parts, -1)["text"])
    multiline_records = persist(
        span_lines.groupBy("file_path", "width", "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "value", "text"))).alias(
                "parts"
            ),
            (F.count_if("filled") - 1).alias("further_lines"),
        )
        .withColumns({"line_no": F.col("start"), "text": F.array_join(values, "\n")})
        .drop("parts")
    )
    single_line_records = complete_lines.select(*_RECORD_COLUMNS).union(
        standalone_fragments.select(*_RECORD_COLUMNS)
    )
    return (
        single_line_records.union(multiline_records.select(*_RECORD_COLUMNS)),
        multiline_records,
    )
