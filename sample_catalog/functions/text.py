"""Text conventions of the record export.

Missing values have three spellings: null, the empty string and ``"NA"``.
Inside the library a missing value is null; only upload output writes ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote_name(name))


def blank_to_null(c: Column) -> Column:
    """The empty string becomes null; every other text is kept exactly."""
    return F.nullif(c, F.lit(""))


def is_blank_key(c: Column) -> Column:
    """True when a key is missing in any of its spellings: null, ``""`` or ``"NA"``."""
    return c.isNull() | c.isin("", "NA")


def utc_text(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, counted from the epoch so that no time zone shifts it."""
    seconds = F.floor(F.unix_micros(c) / 1_000_000)
    day = F.floor(seconds / 86_400)
    second = seconds - day * 86_400
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(c.isNotNull(), F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd "), clock))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as upload text.

    Integers in decimal, booleans as ``TRUE``/``FALSE``, timestamps as
    ``yyyy-MM-dd HH:mm:ss`` in UTC whatever the session time zone.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def missing_to_blank(c: Column) -> Column:
    """Null and the exact text ``"NA"`` become ``""``; other text is kept."""
    return F.coalesce(F.nullif(c, F.lit("NA")), F.lit(""))
