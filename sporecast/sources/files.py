"""Loading tables from files: CSV, TSV and HTML, with type inference.

``load_table(spark, path)`` picks the reader by the path's suffix, ignoring
case (``.csv``, ``.tsv``, ``.html``, ``.htm``); globs and folders of such
files work too.  Delimited files are read by Spark's CSV source with every
cell as a string (header row, ``"`` quoting with ``""`` for a quote), then
:func:`infer_types` turns null tokens into NULL and types each column from
its text in one aggregate.  HTML files are read as binary files and the
first visible table of each is extracted inside the tasks.

Quoted line breaks need ``multi_line=True``, which stops Spark from
splitting a file across tasks, so it is off by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.columns import NULL_TOKENS, col
from sporecast.sources import uploads

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Charset names Spark's CSV reader accepts under another spelling.
_CHARSET_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8"}


def _suffix(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hpath)
    return statuses is not None and len(statuses) > 0


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8", multi_line: bool = False
) -> DataFrame:
    """Delimited text with a header row, every cell kept as a string.

    Several files match by column name, whatever the order of their columns;
    a column that a file lacks is NULL in its rows.
    """
    charset = _CHARSET_ALIASES.get(encoding.strip().lower(), encoding)
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", charset)
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
    )
    table = reader.csv(path)
    if len(table.inputFiles()) < 2:
        return table
    alike = _files_by_header(spark, path, charset)
    if len(alike) == 1:
        return table
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(files) for files in alike])


def _files_by_header(spark: SparkSession, path: str, charset: str) -> list[list[str]]:
    """The files under ``path``, those with the same first line together."""
    lines = spark.read.schema("line string").option("sep", "\u0001").option("quote", "").option("encoding", charset).csv(path)
    first = (
        lines.where("_metadata.file_block_start = 0")
        .select(F.col("_metadata.file_path").alias("file"), "line", F.monotonically_increasing_id().alias("place"))
        .groupBy("file")
        .agg(F.min_by("line", "place").alias("header"))
    )
    groups = first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).collect()
    return sorted([unquote(f) for f in r["files"]] for r in groups)


def read_html_tables(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """The first visible table of every HTML file under ``path``, as string columns.

    Files without a table contribute no rows; if no file has one, this is a
    ``ValueError``.  Columns are the union of the header names, in order of
    first appearance.
    """
    files = (
        spark.read.format("binaryFile").load(path)
        .select(F.col("path").alias("file"), F.col("content"))
        .withColumn("file_id", F.xxhash64("file"))
        .withColumn("encoding", F.lit(encoding))
        .withColumn("name", F.lit("page.html"))
    )
    parsed = uploads.parse_uploads(files, "file_id", "name", "encoding", "content")
    records = parsed.where(F.col("record_no").isNotNull() & uploads.well_formed(F.col("header"), F.col("cells")))
    headers = records.select(F.posexplode("header").alias("pos", "name")).groupBy("name").agg(F.min("pos").alias("pos"))
    names = [r["name"] for r in headers.orderBy("pos", "name").collect()]
    if not names:
        raise ValueError(f"no HTML table found under {path}")
    cell = lambda n: F.try_element_at("cells", F.array_position("header", n).cast("int"))
    return records.select(*[F.when(F.array_contains("header", n), cell(n)).alias(n) for n in names])


def infer_types(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    thousands: bool = False,
) -> DataFrame:
    """Turn null tokens into NULL, then type each string column from its text.

    A column becomes bigint when every non-null cell is an optionally signed
    digit string, else double when every cell is a decimal or exponent
    number, else boolean when every cell is true or false in any case, else
    it stays string.  Category codes such as ``t`` or ``1f`` stay strings.
    With ``thousands``, numbers written like ``1,234`` count as numbers.
    """
    columns = [c for c in (df.columns if columns is None else columns) if dict(df.dtypes)[c] == "string"]
    cleaned = written = {c: F.when(~col(c).isin(*null_tokens), col(c)) for c in columns}
    if thousands:
        grouped = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
        cleaned = {c: F.when(v.rlike(grouped), F.regexp_replace(v, ",", "")).otherwise(v) for c, v in cleaned.items()}
    aggs = []
    for i, c in enumerate(columns):
        v = cleaned[c]
        aggs += [
            F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER))), F.lit(False)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(_DECIMAL))), F.lit(False)).alias(f"d{i}"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), F.lower(v).isin("true", "false"))), F.lit(False)).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    stats = df.agg(*aggs).collect()[0] if aggs else None
    out = []
    for c in df.columns:
        if c not in cleaned:
            out.append(col(c).alias(c))
            continue
        i = columns.index(c)
        v = cleaned[c]
        if stats[f"n{i}"] == 0:
            out.append(v.alias(c))
        elif stats[f"i{i}"]:
            out.append(v.cast("bigint").alias(c))
        elif stats[f"d{i}"]:
            out.append(v.cast("double").alias(c))
        elif stats[f"b{i}"]:
            out.append((F.lower(v) == "true").alias(c))
        else:
            out.append(written[c].alias(c))  # text keeps its commas
    return df.select(*out)


def load_table(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    multi_line: bool = False,
    infer: bool = True,
) -> DataFrame:
    """Load a CSV, TSV or HTML table (by suffix, ignoring case) and type its columns.

    An empty path or another suffix is a ``ValueError``; a path that matches
    no file is a ``FileNotFoundError``.
    """
    if not path or not path.strip():
        raise ValueError("the data path is empty")
    kind = _suffix(path)
    if kind not in ("csv", "tsv", "html", "htm"):
        raise ValueError(f"unsupported file type {kind!r}: expected .csv, .tsv, .html or .htm")
    if not _exists(spark, path):
        raise FileNotFoundError(path)
    if kind == "csv":
        df = read_delimited(spark, path, ",", encoding, multi_line)
    elif kind == "tsv":
        df = read_delimited(spark, path, "\t", encoding, multi_line)
    else:
        df = read_html_tables(spark, path, encoding)
        return infer_types(df, thousands=True) if infer else df
    return infer_types(df) if infer else df
