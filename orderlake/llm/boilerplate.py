"""Line-level deduplication for web pages: remove lines that a site repeats on many pages.

Frequency is computed per host, so a line that is boilerplate on one host is kept on another where
it is content. Lines are counted and matched by 128-bit fingerprints, with partial aggregation
before the shuffle; a host's pages are never collected into one partition.
"""

import html
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from orderlake.functions.text import null_if_empty
from orderlake.llm.batches import map_rows
from orderlake.llm.corpus import assign_row_ids
from orderlake.operators.skew import join_lookup
from orderlake.sources.workspace import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_INVISIBLE_HTML_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))", re.S | re.I
)
_TAG_PATTERN = re.compile(r"<(?:/?([A-Za-z][A-Za-z0-9]*)(?![A-Za-z0-9])|[!?])[^<>]*>")
# The HTML elements that start a new line.
_BLOCK_ELEMENTS = frozenset("""
    address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hr li main nav ol option p pre section table td th title tr ul
    """.split())


def extract_page_lines(pages: DataFrame) -> DataFrame:
    """Return each ``page_id``, the ``host`` of its ``url`` and the visible ``lines`` of ``html``.

    The host is lowercased and stripped of its port and ``www.``; it is null if the URL has none.
    Whitespace within lines is collapsed and empty lines are dropped. Null HTML yields no lines.
    No other column is read.
    """
    markup = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    input_df = pages.select(
        F.col("page_id").cast("long"), url_host(F.col("url")), markup
    )
    schema = "page_id long, host string, lines array<string>"
    return map_rows(
        input_df.toDF("page_id", "host", "markup"), _extract_visible_lines, schema
    )


def url_host(url: Column) -> Column:
    """Extract the normalised host from a URL, or null if it has none."""
    return null_if_empty(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1))


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    Expects the output of :func:`extract_page_lines`. A line exactly at the threshold is kept. So
    is one on fewer than ``min_pages`` pages, since a small site would otherwise lose all its
    content. The default ratio is low because sites rotate their banners and footers.

    Returns one row per input row: ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and the
    remaining lines, in order, as ``text``. Every row counts as a page, regardless of its id and
    including duplicates, but a line counts once per page. Pages without a host keep all lines.
    """
    lines = F.coalesce("lines", F.array().cast("array<string>")).alias("lines")
    pages = assign_row_ids(pages.select("page_id", "host", lines))
    pages_with_host = pages.dropna(subset="host")
    fingerprint_cols = fingerprint(["host", "line"])

    host_page_counts = pages_with_host.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    frequent_lines = (
        pages_with_host.select(
            "host", F.explode(F.array_distinct("lines")).alias("line")
        )
        .groupBy("host", *fingerprint_cols)
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    is_boilerplate = F.col("pages") / F.col("host_pages") > max_ratio
    boilerplate = join_lookup(
        frequent_lines, host_page_counts, ["host"], "inner"
    ).filter(is_boilerplate)

    dropped_by_page = (
        pages_with_host.select(
            "row_no", "host", F.posexplode("lines").alias("position", "line")
        )
        .select("row_no", "position", *fingerprint_cols)
        .join(
            materialize(boilerplate.select(*FINGERPRINT_COLUMNS)),
            list(FINGERPRINT_COLUMNS),
            "semi",
        )
        .groupBy("row_no")
        .agg(F.collect_list("position").alias("dropped"))
    )
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_positions = F.array_except(
        F.transform("lines", lambda _, pos: pos), dropped_positions
    )
    return pages.join(dropped_by_page, "row_no", "left").select(
        "page_id",
        "host",
        F.size("lines").alias("n_lines"),
        F.size(dropped_positions).alias("n_dropped"),
        F.array_join(
            F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
        ).alias("text"),
    )


def _extract_visible_lines(
    page_id: int | None, host: str | None, markup: bytes
) -> Iterator[tuple]:
    def replace_tag(match: re.Match) -> str:
        return "\n" if (match[1] or "").lower() in _BLOCK_ELEMENTS else ""

    text = _TAG_PATTERN.sub(
        replace_tag, _INVISIBLE_HTML_PATTERN.sub("", markup.decode(errors="replace"))
    )
    lines = (" ".join(line.split()) for line in _unescape_html(text).split("\n"))
    yield page_id, host, [line for line in lines if line]


def _unescape_html(text: str) -> str:
    # Python raises on integers with thousands of digits, and none that large is a valid code point.
    return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
