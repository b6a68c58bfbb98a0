"""Upload jobs on the sf0.01 tables, against a brute-force reading in plain Python."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq

from sporecast.plans import upload_jobs


def _brute_force_csv(sf_dir: str, suffix: str, sep: str) -> set[tuple]:
    table = pq.read_table(f"{sf_dir}/specimen_files.parquet").to_pylist()
    out = set()
    for f in table:
        path = f["path"] or ""
        if not path.lower().endswith(suffix):
            continue
        enc = "iso-8859-1" if f["encoding"].lower() in ("latin-1", "iso-8859-1") else f["encoding"].lower()
        rows = [r for r in csv.reader(io.StringIO(f["content"].decode(enc), newline=""), delimiter=sep) if r]
        if not rows:
            continue
        header = [h.replace("-", "_") for h in rows[0]]
        for n, cells in enumerate(rows[1:], start=1):
            if len(cells) == len(header):
                rec = dict(zip(header, cells))
                out.add((f["file_id"], n, rec.get("specimen_id"), rec.get("poisonous"), rec.get("cap_shape"), rec.get("notes")))
    return out


def test_read_csv_and_tsv_match_a_plain_reading(spark, sf001):
    for suffix, sep, job in ((".csv", ",", upload_jobs.read_csv_uploads), (".tsv", "\t", upload_jobs.read_tsv_uploads)):
        got = {
            (r["file_id"], r["record_no"], r["specimen_id"], r["poisonous"], r["cap_shape"], r["notes"])
            for r in job(spark, sf001).collect()
        }
        assert got == _brute_force_csv(sf001, suffix, sep)


def test_file_status_counts_match_loaded_records(spark, sf001):
    status = upload_jobs.upload_file_status(spark, sf001).collect()
    files = pq.read_table(f"{sf001}/specimen_files.parquet").num_rows
    assert len(status) == files
    loaded = upload_jobs.load_uploaded_files(spark, sf001)
    assert sum(r["records_loaded"] for r in status) == loaded.count()
    assert all(r["records_loaded"] == 0 and r["records_rejected"] == 0 for r in status if r["status"] != "loaded")
    assert {r["status"] for r in status} <= {"loaded", "empty_path", "unsupported_suffix", "no_table", "unreadable"}
    assert loaded.where("specimen_id IS NULL").count() == 0


def test_page_tables_have_one_cell_per_header_column(spark, sf001):
    cells = upload_jobs.extract_page_tables(spark, sf001)
    per_row = cells.groupBy("page_id", "row_no").count().select("count").distinct().collect()
    assert len(per_row) == 1
    assert cells.select("page_id", "row_no", "column_name").distinct().count() == cells.count()


def test_inferred_types_match_a_plain_reading(spark, sf001):
    import re

    from sporecast.functions.columns import NULL_TOKENS

    records = upload_jobs.read_csv_uploads(spark, sf001).unionByName(upload_jobs.read_tsv_uploads(spark, sf001))
    columns = upload_jobs.RECORD_COLUMNS
    values = {c: [] for c in columns}
    for r in records.collect():
        for c in columns:
            values[c].append(None if r[c] in NULL_TOKENS else r[c])
    integer = re.compile(r"^[+-]?[0-9]+$")
    decimal = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    expected = {}
    for c, vs in values.items():
        present = [v for v in vs if v is not None]
        if not present:
            kind = "string"
        elif all(integer.match(v) for v in present):
            kind = "bigint"
        elif all(decimal.match(v) for v in present):
            kind = "double"
        elif all(v.lower() in ("true", "false") for v in present):
            kind = "boolean"
        else:
            kind = "string"
        expected[c] = (kind, len(vs) - len(present))
    got = {r["column_name"]: (r["inferred_type"], r["null_count"]) for r in upload_jobs.infer_column_types(spark, sf001).collect()}
    assert got == expected
