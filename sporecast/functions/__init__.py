"""Column expressions shared by the operators and jobs."""

from sporecast.functions.columns import (
    NULL_TOKENS,
    UPLOAD_NULL_TOKENS,
    col,
    nan_to_null,
    quote,
    utc_date,
    utc_hour,
)

__all__ = [
    "NULL_TOKENS",
    "UPLOAD_NULL_TOKENS",
    "col",
    "nan_to_null",
    "quote",
    "utc_date",
    "utc_hour",
]
