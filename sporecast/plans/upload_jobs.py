"""Ingestion of raw specimen uploads and fetched field-survey pages.

``specimen_files`` holds uploaded files as bytes with a declared charset;
``field_pages`` holds fetched HTML.  These jobs turn them into specimen
records, report per file what happened, and infer column types from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.columns import UPLOAD_NULL_TOKENS, NULL_TOKENS, whole_number
from sporecast.plans.specimens import LABEL, TRAITS, read_table
from sporecast.session import materialize, new_job_dir
from sporecast.sources import uploads

# Columns of an uploaded specimen record, as named after reading ("-" becomes "_").
RECORD_COLUMNS = ("specimen_id", LABEL, *TRAITS, "cap_diameter", "spot_count", "notes")

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen_files")


def parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized records (and one marker row per file) of every readable upload."""
    return uploads.parse_uploads(_files(spark, data_dir), "file_id", "path", "encoding", "content")


def _text_records(parsed: DataFrame) -> DataFrame:
    """Well-formed records as strings, one column per record field."""
    recs = parsed.where(F.col("record_no").isNotNull())
    recs = recs.where(uploads.well_formed(F.col("header"), F.col("cells")))
    m = uploads.cell_map(F.col("header"), F.col("cells"))
    return recs.select(
        F.col("key").alias("file_id"),
        "record_no",
        *[F.try_element_at(m, F.lit(c)).alias(c) for c in RECORD_COLUMNS],
    )


def _read_delimited(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    """Text records of the files of one format; unreadable files are listed with their reason in a table beside them."""
    files = _files(spark, data_dir)
    parsed = materialize(
        uploads.parse_uploads(files.where(uploads.file_format(F.col("path")) == fmt), "file_id", "path", "encoding", "content")
    )
    unreadable = parsed.where(F.col("status") == "unreadable").select(F.col("key").alias("file_id"), "reason")
    unreadable.write.parquet(f"{new_job_dir(spark, f'{fmt}_uploads')}/quarantine")
    return _text_records(parsed)


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the .csv uploads, all cells kept as written."""
    return _read_delimited(spark, data_dir, "csv")


def read_tsv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the .tsv uploads, all cells kept as written."""
    return _read_delimited(spark, data_dir, "tsv")


def _null_tokens(c: Column, tokens=UPLOAD_NULL_TOKENS) -> Column:
    return F.when(~c.isin(*tokens), c)


def typed_records(parsed: DataFrame) -> DataFrame:
    """Records typed as specimen rows, with ``_reject`` naming why a record is refused.

    Each file's marker row stays, without a ``record_no``; its ``_reject`` says why the whole file is refused.
    """
    ok_shape = uploads.well_formed(F.col("header"), F.col("cells"))
    # Null tokens go first: tested again for every column, they make generated code too long for the JVM to compile.
    present = F.transform("cells", lambda c: _null_tokens(c))
    # The map is a column of its own, so that a record builds it once and not for every cell read from it.
    parsed = parsed.withColumn("_by_name", F.when(ok_shape, uploads.cell_map(F.col("header"), present)))
    cell = {c: F.try_element_at("_by_name", F.lit(c)) for c in RECORD_COLUMNS}
    spec = cell["specimen_id"]
    spec_id = F.when(spec.rlike(_INTEGER), spec.try_cast("bigint"))
    reject = (
        F.when(F.col("record_no").isNull(), F.when(F.col("status") != "loaded", F.coalesce("reason", "status")))
        .when(~ok_shape, F.lit("wrong field count"))
        .when(spec_id.isNull(), F.lit("specimen_id is not an integer"))
    )
    return parsed.select(
        F.col("key").alias("file_id"),
        "record_no",
        spec_id.alias("specimen_id"),
        *[cell[c].alias(c) for c in (LABEL, *TRAITS)],
        F.when(cell["cap_diameter"].rlike(_DECIMAL), cell["cap_diameter"].try_cast("double")).alias("cap_diameter"),
        whole_number(F.regexp_replace(cell["spot_count"], ",", "")).alias("spot_count"),
        cell["notes"].alias("notes"),
        reject.alias("_reject"),
        F.col("cells").alias("_cells"),
        F.col("status").alias("_status"),
    )


def accepted(typed: DataFrame) -> DataFrame:
    """The specimen records among :func:`typed_records`."""
    return typed.where(F.col("record_no").isNotNull() & F.col("_reject").isNull()).drop("_reject", "_cells", "_status")


def refused(typed: DataFrame) -> DataFrame:
    """The refused records, and refused files without a ``record_no``, each with its reason."""
    return typed.where(F.col("_reject").isNotNull()).select(
        "file_id", "record_no", F.col("_reject").alias("reason"), F.col("_cells").alias("cells")
    )


def screened_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All uploads parsed once: the accepted records, and the refused records and files."""
    files = _files(spark, data_dir)
    typed = materialize(typed_records(uploads.parse_uploads(files, "file_id", "path", "encoding", "content")))
    fmt = uploads.file_format(F.col("path"))
    skipped = files.where(fmt.isin("empty_path", "unsupported_suffix")).select("file_id", fmt.alias("reason"))
    return accepted(typed), refused(typed).unionByName(skipped, allowMissingColumns=True)


def load_uploaded_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed specimen records from every readable upload.

    The loaded records are written as a table.  Malformed records (file,
    record number, reason, raw cells) and files that cannot be read (without a
    record number) go to a quarantine table beside it.
    """
    records, rejects = screened_files(spark, data_dir)
    out_dir = output_dir or new_job_dir(spark, "uploaded_specimens")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: suffix, status and the accepted and rejected record counts."""
    files = _files(spark, data_dir)
    typed = typed_records(uploads.parse_uploads(files, "file_id", "path", "encoding", "content"))
    record = F.col("record_no").isNotNull()
    outcomes = typed.groupBy("file_id").agg(
        F.max(F.when(~record, F.col("_status"))).alias("_parsed"),
        F.count_if(record & F.col("_reject").isNull()).alias("_loaded"),
        F.count_if(record & F.col("_reject").isNotNull()).alias("_rejected"),
    )
    fmt = uploads.file_format(F.col("path"))
    listed = files.select("file_id", uploads.suffix(F.col("path")).alias("suffix"), fmt.alias("_format"))
    return listed.join(outcomes, "file_id", "left").select(
        "file_id",
        "suffix",
        F.coalesce("_parsed", "_format").alias("status"),
        F.coalesce("_loaded", F.lit(0)).alias("records_loaded"),
        F.coalesce("_rejected", F.lit(0)).alias("records_rejected"),
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded column's type (bigint, double, boolean or string) from its text,
    after null tokens, over all CSV and TSV records."""
    files = _files(spark, data_dir)
    parsed = uploads.parse_uploads(
        files.where(uploads.file_format(F.col("path")).isin("csv", "tsv")), "file_id", "path", "encoding", "content"
    )
    recs = _text_records(parsed)
    long = recs.select(*RECORD_COLUMNS).unpivot(
        ids=[], values=list(RECORD_COLUMNS), variableColumnName="column_name", valueColumnName="value"
    )
    v = F.when(~F.col("value").isin(*NULL_TOKENS), F.col("value"))
    stats = long.select("column_name", v.alias("v")).groupBy("column_name").agg(
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count(F.col("v")).alias("_n"),
        F.coalesce(F.bool_and(F.col("v").rlike(_INTEGER)), F.lit(False)).alias("_int"),
        F.coalesce(F.bool_and(F.col("v").rlike(_DECIMAL)), F.lit(False)).alias("_dbl"),
        F.coalesce(F.bool_and(F.lower(F.col("v")).isin("true", "false")), F.lit(False)).alias("_bool"),
    )
    kind = (
        F.when(F.col("_n") == 0, F.lit("string"))
        .when(F.col("_int"), F.lit("bigint"))
        .when(F.col("_dbl"), F.lit("double"))
        .when(F.col("_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return stats.select("column_name", kind.alias("inferred_type"), "null_count")


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first visible table of every fetched field page."""
    pages = read_table(spark, data_dir, "field_pages")
    parsed = uploads.parse_pages(pages, "page_id", "html")
    cells = F.arrays_zip(F.col("header").alias("column_name"), F.col("cells").alias("value"))
    limited = F.slice(cells, 1, F.size("header"))
    return parsed.select(F.col("key").alias("page_id"), F.col("record_no").alias("row_no"), F.inline(limited)).where(
        F.col("column_name").isNotNull()
    )
