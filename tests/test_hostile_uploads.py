"""One bad upload must neither stop the others nor shift their cells.  All file contents are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sporecast.operators import cleaning, evaluation
from sporecast.plans import model_jobs, upload_jobs
from sporecast.sources import uploads
from sporecast.sources.files import infer_types
from sporecast.sources.html_tables import first_visible_table
from sporecast.streaming.tables import VersionedTable

FILES = {
    1: b"\xef\xbb\xbfid,note\n1,plain\n",
    2: b"id,note\n2," + b"x" * 200_000 + b"\n",
    3: b"cap-shape,cap_shape,id\na,b,3\n",
    4: b'id,note\n4,"never closed\n5,b\n',
    5: b"id,note\n6,\xff\n",
}


def test_each_file_is_read_on_its_own(spark):
    rows = [(k, f"f{k}.csv", "utf-8", bytearray(v)) for k, v in FILES.items()]
    files = spark.createDataFrame(rows, "k long, path string, encoding string, content binary")
    parsed = uploads.parse_uploads(files, "k", "path", "encoding", "content")
    good = parsed.where(F.col("record_no").isNotNull() & uploads.well_formed(F.col("header"), F.col("cells")))
    cells = {r.key: r.m for r in good.select("key", uploads.cell_map(F.col("header"), F.col("cells")).alias("m")).collect()}
    assert cells[1] == {"id": "1", "note": "plain"}
    assert cells[2] == {"id": "2", "note": "x" * 200_000}
    assert cells[3] == {"cap_shape": "a", "id": "3"}
    assert cells[4] == {"id": "4", "note": "never closed\n5,b\n"}
    bad = parsed.where("status = 'unreadable'").collect()
    assert [r.key for r in bad] == [5] and "not valid" in bad[0].reason


def test_cells_are_found_by_name_in_odd_records(spark):
    rows = [
        (["a-b", "c"], ["1", None]),
        (["a-b", "a_b", "c", "c"], ["1", "2", "3", "4"]),
        (["a", None], ["1", "2"]),
        (["a", "b"], ["1"]),
        (["a"], ["1", "2"]),
        ([], []),
        (None, ["1"]),
        (["a"], None),
    ]
    records = spark.createDataFrame(rows, "header array<string>, cells array<string>")
    found = records.select(uploads.cell_map(F.col("header"), F.col("cells"))).collect()
    assert [r[0] for r in found] == [
        {"a_b": "1", "c": None}, {"a_b": "1", "c": "3"}, {"a": "1"}, {"a": "1", "b": None}, {"a": "1"}, {}, None, None
    ]


def test_a_record_is_matched_to_its_header_once(spark):
    parsed = spark.createDataFrame(
        [(1, "loaded", None, 1, ["specimen-id", "odor"], ["7", "NA"]), (1, "loaded", None, 2, ["specimen-id", "odor"], ["x", "n"])],
        uploads.PARSED_SCHEMA,
    )
    typed = upload_jobs.typed_records(parsed)
    assert typed.select("specimen_id", "odor", "_reject").collect() == [(7, None, None), (None, "n", "specimen_id is not an integer")]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_from_entries") == 1
    assert plan.count("#N/A") < len(upload_jobs.RECORD_COLUMNS)  # null tokens are not told apart column by column


def test_a_table_inside_a_cell_leaves_the_row_whole():
    page = "<table><tr><th>a<th>b</tr><tr><td>1<table><tr><td>in</table></td><td>2</td></tr></table>"
    assert first_visible_table(page) == (["a", "b"], [["1", "2"]])


def test_text_keeps_its_commas(spark):
    rows = spark.createDataFrame([("1,234", "1,234"), ("5", "about 5")], "n string, t string")
    assert infer_types(rows, thousands=True).collect() == [(1234, "1,234"), (5, "about 5")]


def test_filled_types_do_not_depend_on_the_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "a long, b long")
    assert cleaning.fill_constant(rows, "Unknown", ["a"]).dtypes == [("a", "string"), ("b", "bigint")]
    for fill in (cleaning.fill_mean, cleaning.fill_median):
        assert fill(rows).dtypes == [("a", "double"), ("b", "double")]
        assert fill(rows).collect() == [(1.0, None), (2.0, None)]


def test_only_a_missing_folder_means_no_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        table.latest()


def test_gate_fails_below_the_minimum(spark, sf0001):
    with pytest.raises(evaluation.AccuracyGateError):
        model_jobs.accuracy_gate(spark, sf0001, min_accuracy=1.01)
