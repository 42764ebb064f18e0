"""Row and column cleaning: header rows, fills and fixed label codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five close statuses of a forum question and their fixed codes.
STATUS_CODES = {
    "not a real question": 0,
    "not constructive": 1,
    "off topic": 2,
    "open": 3,
    "too localized": 4,
}


def drop_header_rows(df: DataFrame, c: str, header_value: str) -> DataFrame:
    """Remove header lines read as data.

    A row is dropped when ``c``, after removing one trailing carriage return,
    equals ``header_value``.  The not-equal test also drops rows where ``c``
    is null.
    """
    return df.where(F.regexp_replace(F.col(c), r"\r\z", "") != F.lit(header_value))


def drop_empty_text(df: DataFrame, c: str) -> DataFrame:
    """Remove rows whose text is null or empty."""
    return df.where(F.col(c) != F.lit(""))


def fill_numeric(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN by ``value`` in the given numeric columns."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value)).otherwise(F.col(c)).cast("double")
            for c in cols
        }
    )


def code_map(mapping: Mapping[str, int]) -> Column:
    """A literal map column from label to code."""
    keys = list(mapping)
    return F.map_from_arrays(F.lit(keys), F.lit([int(mapping[k]) for k in keys]))


def map_labels(c: str | Column, mapping: Mapping[str, int] = STATUS_CODES) -> Column:
    """Code a label by a fixed table; anything else (other case, spaces, null) gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.try_element_at(code_map(mapping), col)).cast("int")


def attach_by_key(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Put columns of ``other`` beside each row of ``df`` by key, never by position."""
    return df.join(other, key if isinstance(key, str) else list(key), "left")
