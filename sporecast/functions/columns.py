"""Column helpers that every job relies on.

Column names in specimen data are arbitrary text (``cap-shape``,
``stalk.root``), so every reference goes through :func:`col`, which
backtick-quotes the name.  Time fields are computed from epoch
microseconds so that "UTC hour", "UTC day" and friends do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that mean "missing" when a delimited or HTML table is typed
# (the pandas reader defaults).  "?" and lower-case "none" are ordinary values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Null cell texts written by the specimen upload tools.
UPLOAD_NULL_TOKENS = ("", "NA", "N/A", "None", "null", "nan", "NaN", "NULL", "#N/A")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots, dashes and spaces survive."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that treats ``name`` literally."""
    return F.col(quote(name))


def nan_to_null(c: Column) -> Column:
    """Turn a floating-point NaN into NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    out = []
    for field in df.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_week(ts: Column) -> Column:
    """Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def sorted_join(arr: Column, sep: str = ", ") -> Column:
    """Sort an array of strings by code point and join it; NULL when empty."""
    return F.when(F.size(arr) > 0, F.array_join(F.sort_array(arr), sep))


def whole_number(text: Column) -> Column:
    """The integer that ``text`` writes, however it does so (``7``, ``07``, ``7.0``); NULL for anything else."""
    exact = text.try_cast("decimal(38, 18)")
    return F.coalesce(text.try_cast("bigint"), F.when(exact == F.floor(exact), exact.try_cast("bigint")))
