from collections import Counter

import pytest

from orderlake.llm.boilerplate import (
    MAX_RATIO,
    MIN_PAGES,
    drop_boilerplate,
    extract_page_lines,
)
from orderlake.llm.queries import pages_without_boilerplate
from orderlake.sources.readers import read_table
from tests.checks import row_counts
from tests.llm.corpora import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LINES_SCHEMA = "page_id long, host string, lines array<string>"


def test_extracts_host_and_visible_lines(spark):
    pages = [
        (
            1,
            "HTTPS://me@WWW.Example.com:8080/a?b#c",
            '<!DOCTYPE html><title>A &amp; B</title><script>s="</p>"</script><!-- <p>no -->'
            "<STYLE>p{}</STYLE><p>one <b>bold</b>\tword<br/>1 &lt;p&gt; < 2<li>  </li>",
        ),
        (
            2,
            "//blog.example.com?x=http://other.example.org",
            "plain\n\ntext<script>never closed",
        ),
        (3, "not a url", f"&#{'9' * 5000};"),
        (None, None, None),
    ]
    result = extract_page_lines(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    ).collect()
    assert list(map(tuple, result)) == [
        (1, "example.com", ["A & B", "one bold word", "1 <p> < 2"]),
        (2, "blog.example.com", ["plain", "text"]),
        (3, None, ["\N{REPLACEMENT CHARACTER}"]),
        (None, None, []),
    ]


@pytest.mark.parametrize(
    ("ratio", "gone"), [(0.3, {"menu"}), (0.29, {"menu", "tie"}), (1, set())]
)
def test_drops_only_lines_above_ratio_per_host(spark, ratio, gone):
    shop = [
        (n, "shop", ["menu", f"offer {n}", *["tie"] * (n < 3) * 5, "menu"])
        for n in range(10)
    ]
    blog = [(n, "blog", [f"post {n}", *["menu"] * (n < 13)]) for n in range(10, 40)]
    tiny = [(40, "tiny", ["menu"]), (41, "tiny", ["menu"])]
    result = drop_boilerplate(
        spark.createDataFrame(shop + blog + tiny, LINES_SCHEMA), ratio
    )
    assert row_counts(result, "page_id", "text") == Counter(
        (
            page_id,
            "\n".join(line for line in lines if host != "shop" or line not in gone),
        )
        for page_id, host, lines in shop + blog + tiny
    )


def test_sample_pages_match_brute_force(spark, test_data):
    data_dir = f"{test_data}/sf0.1"
    pages = extract_page_lines(read_table(spark, data_dir, "pages")).collect()
    pages_per_host = Counter(page.host for page in pages)
    pages_per_line = Counter(
        (page.host, line) for page in pages for line in set(page.lines)
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= MIN_PAGES and n / pages_per_host[key[0]] > MAX_RATIO
    }
    expected = Counter()
    for page_id, host, lines in pages:
        content_lines = [line for line in lines if (host, line) not in boilerplate]
        expected[
            page_id,
            host,
            len(lines),
            len(lines) - len(content_lines),
            "\n".join(content_lines),
        ] += 1
    assert (
        boilerplate
        and row_counts(pages_without_boilerplate(spark, data_dir)) == expected
    )


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    pages = [
        *[(None, None, ["menu"])] * 3,
        *[(1, "site", ["menu", "twice"])] * 2,
        (
            1,
            "site",
            [line for unique_line in unique_lines for line in ("menu", unique_line)],
        ),
        (2, "site", []),
        (3, "site", None),
    ]
    result = drop_boilerplate(
        with_clashing_columns(spark.createDataFrame(pages, LINES_SCHEMA))
    )
    assert row_counts(result) == Counter(
        [
            *[(None, None, 1, 0, "menu")] * 3,
            *[(1, "site", 2, 1, "twice")] * 2,
            (1, "site", 100_000, 50_000, "\n".join(unique_lines)),
            (2, "site", 0, 0, ""),
            (3, "site", 0, 0, ""),
        ]
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate(
        extract_page_lines(spark.createDataFrame([], PAGES_SCHEMA))
    ).isEmpty()
