"""Tokenizing uploaded files and pages: delimited text, charsets and HTML tables."""

from __future__ import annotations

from sporecast.sources import uploads
from sporecast.sources.html_tables import first_visible_table


def test_csv_quotes_newlines_and_short_records():
    # Made-up upload content for the test.
    text = 'id,cap-shape,notes\n1,x,"x ""y"", z"\n2,b,"two\nlines"\n3,f\n4,k,last'
    rows = uploads.parse_file(7, "csv", "utf-8", text.encode("utf-8"))
    records = [r for r in rows if r[3] is not None]
    assert [r[5] for r in records] == [["1", "x", 'x "y", z'], ["2", "b", "two\nlines"], ["3", "f"], ["4", "k", "last"]]
    assert [r[3] for r in records] == [1, 2, 3, 4]
    assert rows[-1][1] == "loaded" and rows[-1][3] is None


def test_tsv_and_latin1():
    content = "id\tname\n1\tcaf\xe9\n".encode("latin-1")
    rows = uploads.parse_file(1, "tsv", "latin-1", content)
    assert rows[0][5] == ["1", "café"]


def test_unreadable_charset_and_header_only():
    assert uploads.parse_file(1, "csv", "klingon-8", b"a\n1")[0][1] == "unreadable"
    assert uploads.parse_file(1, "csv", "utf-8", b"id,a\n") == [(1, "loaded", None, None, None, None)]


def test_html_first_visible_table_with_spans():
    # Made-up page for the test.
    html = """
    <table style="display:none"><tr><th>secret</th></tr><tr><td>1</td></tr></table>
    <table>
      <thead><tr><th>id</th><th>label</th><th>note</th></tr></thead>
      <tbody>
        <tr><td>1</td><td rowspan="2">p</td><td>a &amp; b<br>c</td></tr>
        <tr><td>2</td><td>  spaced   out </td></tr>
        <tr><td>3</td><td>e</td><td></td></tr>
      </tbody>
      <tfoot><tr><td colspan="3">1,234 total</td></tr></tfoot>
    </table>
    <table><tr><th>other</th></tr><tr><td>x</td></tr></table>
    """
    header, body = first_visible_table(html)
    assert header == ["id", "label", "note"]
    assert body == [
        ["1", "p", "a & b c"],
        ["2", "p", "spaced out"],
        ["3", "e", None],
        ["1,234 total", "1,234 total", "1,234 total"],
    ]


def test_spans_that_are_no_count_cover_one_cell():
    page = "<table><tr><th>a<th>b</tr><tr><td rowspan>1</td><td colspan=''>2</td></tr><tr><td rowspan='x'>3</td><td colspan='0'>4</td></tr></table>"
    assert first_visible_table(page) == (["a", "b"], [["1", "2"], ["3", "4"]])


def test_html_header_from_leading_th_rows_and_no_table():
    header, body = first_visible_table("<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td></tr></table>")
    assert header == ["a", "b"] and body == [["1", "2"]]
    assert first_visible_table("<p>diary entry, no table</p>") is None
    assert first_visible_table('<div style="display: none"><table><tr><td>x</td></tr></table></div>') is None


def test_suffix_and_format(spark):
    df = spark.createDataFrame(
        [("a/b/c.CSV",), ("x.Tsv",), ("p.htm",), ("q.json",), ("",), ("noext",)], "path string"
    )
    out = df.select(uploads.suffix(df.path).alias("s"), uploads.file_format(df.path).alias("f")).collect()
    assert [(r["s"], r["f"]) for r in out] == [
        ("csv", "csv"), ("tsv", "tsv"), ("htm", "html"), ("json", "unsupported_suffix"),
        (None, "empty_path"), (None, "unsupported_suffix"),
    ]


def test_parse_uploads_in_spark(spark):
    files = spark.createDataFrame(
        [
            (1, "a.csv", "utf-8", b"id,x\n1,a\n2,b,extra\n"),
            (2, "b.html", "utf-8", b"<p>no table</p>"),
            (3, "c.json", "utf-8", b"{}"),
        ],
        "file_id bigint, path string, encoding string, content binary",
    )
    parsed = uploads.parse_uploads(files, "file_id", "path", "encoding", "content").collect()
    assert {(r["key"], r["status"], r["record_no"]) for r in parsed} == {
        (1, "loaded", 1), (1, "loaded", 2), (1, "loaded", None), (2, "no_table", None)
    }
