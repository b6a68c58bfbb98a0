"""Loading CSV, TSV and HTML files with type inference."""

from __future__ import annotations

import pytest

from sporecast.sources.files import load_table

HEADER = "id,cap-shape,score,flag,code,day"
ROWS = ["1,x,1.5,True,t,2024-01-01", "2,b,NA,false,f,2024-01-02", "3,,2.5,true,?,None", "4,k,3,False,none,2024-01-04"]


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *ROWS]) + "\n")
    (tmp_path / "a.TSV").write_text("\n".join([HEADER.replace(",", "\t"), *[r.replace(",", "\t") for r in ROWS]]) + "\n")
    (tmp_path / "q.csv").write_text('id,note\n1,"x ""y"", z"\n2,"two\nlines"\n')
    (tmp_path / "l.csv").write_bytes("id,name\n1,caf\xe9\n".encode("latin-1"))
    # Made-up page for the test.
    (tmp_path / "a.html").write_text(
        "<table style='display:none'><tr><th>x</th></tr><tr><td>1</td></tr></table>"
        "<table><thead><tr><th>id</th><th>label</th><th>count</th></tr></thead>"
        "<tr><td>1</td><td rowspan='2'>p &amp; q</td><td>1,234</td></tr><tr><td>2</td><td>5</td></tr></table>"
    )
    (tmp_path / "none.html").write_text("<p>no table</p>")
    (tmp_path / "a.json").write_text("{}")
    return tmp_path


def test_csv_and_tsv_give_the_same_table(spark, folder):
    csv = load_table(spark, str(folder / "a.csv"))
    tsv = load_table(spark, str(folder / "a.TSV"))
    assert csv.dtypes == tsv.dtypes == [
        ("id", "bigint"), ("cap-shape", "string"), ("score", "double"), ("flag", "boolean"), ("code", "string"), ("day", "string")
    ]
    assert sorted(csv.collect()) == sorted(tsv.collect())
    rows = {r["id"]: r for r in csv.collect()}
    assert rows[2]["score"] is None and rows[3]["cap-shape"] is None and rows[3]["day"] is None
    assert rows[3]["code"] == "?" and rows[4]["code"] == "none" and rows[1]["flag"] is True


def test_quoting_multiline_and_charset(spark, folder):
    rows = load_table(spark, str(folder / "q.csv"), multi_line=True).orderBy("id").collect()
    assert [r["note"] for r in rows] == ['x "y", z', "two\nlines"]
    assert load_table(spark, str(folder / "l.csv"), encoding="latin-1").collect()[0]["name"] == "café"


def test_html_first_table(spark, folder):
    df = load_table(spark, str(folder / "a.html"))
    assert df.dtypes == [("id", "bigint"), ("label", "string"), ("count", "bigint")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "p & q", 1234), (2, "p & q", 5)]


def test_errors(spark, folder):
    with pytest.raises(ValueError):
        load_table(spark, "")
    with pytest.raises(ValueError):
        load_table(spark, str(folder / "a.json"))
    with pytest.raises(ValueError):
        load_table(spark, str(folder / "none.html"))
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(folder / "gone.csv"))


def test_files_with_other_column_orders_match_by_name(spark, tmp_path):
    (tmp_path / "part 1.csv").write_text("id,label,odor\n1,p,none\n2,e,foul\n")
    (tmp_path / "part 2.csv").write_text("odor,id,label\nfoul,3,p\n")
    (tmp_path / "part 3.csv").write_text("label,id\ne,4\n")
    rows = load_table(spark, str(tmp_path / "part *.csv")).select("id", "label", "odor").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "p", "none"), (2, "e", "foul"), (3, "p", "foul"), (4, "e", None)]
