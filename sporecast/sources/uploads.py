"""Parsing raw uploaded files and fetched pages inside Spark tasks.

Uploaded files arrive as rows ``(id, path, encoding, content bytes)``.  The
format is picked by the path's suffix, ignoring case: ``.csv`` (comma),
``.tsv`` (tab), ``.html``/``.htm`` (first visible table).  Each task decodes
its files in their declared charset and splits them into records with the
standard-library CSV reader (quoted separators, ``""`` for a quote, quoted
line breaks kept) or the HTML table finder.  Everything after tokenizing -
matching cells to header names, null tokens, typing, validation, counting -
is Spark expressions on the resulting
``(id, status, record_no, header, cells)`` rows.

One file is one task's unit of work; files spread over tasks like any other
rows, so a corpus of millions of uploads parses in parallel.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporecast.sources import html_tables
from sporecast.sources.html_tables import first_visible_table


def _ship_parsers_by_value() -> None:
    """Send the parsing code to the Python workers with each task.

    The tokenizers below run in executor processes; pickling these two
    modules by value means executors need only PySpark, not this package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    for module in (html_tables, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


_ship_parsers_by_value()

PARSED_SCHEMA = "key bigint, status string, reason string, record_no bigint, header array<string>, cells array<string>"

_COLUMNS = ["key", "status", "reason", "record_no", "header", "cells"]

# Charset names that mean ISO-8859-1.
_LATIN1_ALIASES = {"latin-1", "latin1", "iso-8859-1", "iso8859-1", "iso_8859_1", "l1"}


def suffix(path: Column) -> Column:
    """The last '.'-part of the file name, lower-cased; NULL when there is none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    ext = F.regexp_extract(name, r"\.([^.]*)$", 1)
    return F.when(F.instr(name, ".") > 0, F.lower(ext))


def file_format(path: Column) -> Column:
    """``csv``, ``tsv``, ``html``, ``empty_path`` or ``unsupported_suffix``."""
    ext = suffix(path)
    return (
        F.when(path.isNull() | (path == ""), F.lit("empty_path"))
        .when(ext == "csv", F.lit("csv"))
        .when(ext == "tsv", F.lit("tsv"))
        .when(ext.isin("html", "htm"), F.lit("html"))
        .otherwise(F.lit("unsupported_suffix"))
    )


def _codec(encoding: str | None) -> str | None:
    name = (encoding or "").strip().lower()
    if name in _LATIN1_ALIASES:
        return "iso-8859-1"
    try:
        codec = codecs.lookup(name).name
        return "utf-8-sig" if codec == "utf-8" else codec  # a leading byte-order mark is no text
    except LookupError:
        return None


def _decode(content: bytes, encoding: str | None) -> tuple[str | None, str | None]:
    codec = _codec(encoding)
    if codec is None:
        return None, f"unsupported charset {encoding!r}"
    try:
        return bytes(content).decode(codec), None
    except UnicodeDecodeError as exc:
        return None, f"content is not valid {encoding}: {exc.reason} at byte {exc.start}"


def _delimited(text: str, sep: str) -> Iterator[tuple[int, list[str], list[str]]]:
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True)
    header: list[str] | None = None
    n = 0
    for fields in reader:
        if not fields:
            continue
        if header is None:
            header = fields
            continue
        n += 1
        yield n, header, fields


def parse_file(key: int, fmt: str, encoding: str | None, content) -> list[tuple]:
    """Records of one file as (key, status, reason, record_no, header, cells) tuples.

    A file that yields no record still gives one marker row (record_no NULL)
    carrying its status: ``loaded``, ``no_table`` or ``unreadable``.
    """
    text, reason = _decode(content if content is not None else b"", encoding)
    if text is None:
        return [(key, "unreadable", reason, None, None, None)]
    rows: list[tuple] = []
    if fmt == "html":
        table = first_visible_table(text)
        if table is None:
            return [(key, "no_table", "no visible table with text", None, None, None)]
        header, body = table
        for i, cells in enumerate(body, start=1):
            rows.append((key, "loaded", None, i, header, cells))
    else:
        try:
            for n, header, fields in _delimited(text, "\t" if fmt == "tsv" else ","):
                rows.append((key, "loaded", None, n, header, fields))
        except csv.Error as exc:
            return [(key, "unreadable", f"malformed text: {exc}", None, None, None)]
    rows.append((key, "loaded", None, None, None, None))
    return rows


def _chunks(files: Iterator[list[tuple]], rows: int = 5000) -> Iterator[pd.DataFrame]:
    """The records of several files together, handed on as soon as there are ``rows`` of them."""
    out: list[tuple] = []
    for records in files:
        out.extend(records)
        while len(out) >= rows:
            yield pd.DataFrame(out[:rows], columns=_COLUMNS)
            del out[:rows]
    yield pd.DataFrame(out, columns=_COLUMNS)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        files = zip(batch["key"], batch["fmt"], batch["encoding"], batch["content"])
        yield from _chunks(parse_file(int(key), fmt, enc, content) for key, fmt, enc, content in files)


def parse_uploads(files: DataFrame, key: str, path: str, encoding: str, content: str) -> DataFrame:
    """Tokenize every CSV, TSV and HTML file of ``files``.

    Returns PARSED_SCHEMA rows: one per record (record_no set) plus one
    marker row per file; files of other formats are not read.
    """
    wanted = files.select(
        F.col(key).alias("key"),
        file_format(F.col(path)).alias("fmt"),
        F.col(encoding).alias("encoding"),
        F.col(content).alias("content"),
    ).where(F.col("fmt").isin("csv", "tsv", "html"))
    return wanted.mapInPandas(_parse_batches, PARSED_SCHEMA)


def _page_records(key: int, html: str) -> list[tuple]:
    header, body = first_visible_table(html) or ([], [])
    return [(key, "loaded", None, i, header, cells) for i, cells in enumerate(body, start=1)]


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from _chunks(_page_records(int(key), html) for key, html in zip(batch["key"], batch["html"]))


def parse_pages(pages: DataFrame, key: str, html: str) -> DataFrame:
    """First visible table of every page as PARSED_SCHEMA rows (no marker rows)."""
    return pages.select(F.col(key).alias("key"), F.col(html).alias("html")).mapInPandas(_parse_pages, PARSED_SCHEMA)


def cell_map(header: Column, cells: Column) -> Column:
    """Header name (``-`` read as ``_``) -> cell, for a record whose field count matches.

    Where names repeat, the first column of a name counts.
    """
    names = F.transform(header, lambda h: F.replace(h, F.lit("-"), F.lit("_")))
    named = F.zip_with(names, cells, lambda n, c: F.struct(n.alias("name"), c.alias("cell")))
    # Looking up each name's first place takes quadratic time, so only headers that repeat a name pay for it.
    repeats = F.size(F.array_distinct(names)) < F.size(header)
    firsts = F.filter(named, lambda x, i: F.array_position(names, x["name"]) == i + 1)
    return F.map_from_entries(F.when(repeats, firsts).otherwise(F.filter(named, lambda x: x["name"].isNotNull())))


def well_formed(header: Column, cells: Column) -> Column:
    """The record has as many fields as the header."""
    return F.size(cells) == F.size(header)
