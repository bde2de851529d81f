"""Headerless, unquoted text outputs and their readers.

Text formats cannot tell NULL from '' by themselves, so a NULL token is
written for SQL NULL and an empty field for ''.  A field that itself
holds the token's text reads back as NULL; that is the format's limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tagloom.config import NULL_TEXT
from tagloom.functions.columns import split_keep_empty


def _as_text(df: DataFrame, column: str):
    t = df.schema[column].dataType
    c = F.col(column)
    if isinstance(t, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def delimited_lines(df: DataFrame, sep: str, null_token: str = NULL_TEXT) -> DataFrame:
    """One `value` line per row: fields joined by `sep`, NULL as `null_token`."""
    fields = [F.coalesce(_as_text(df, c), F.lit(null_token)) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write a single-column `value` DataFrame as text files into a new folder."""
    lines.select("value").write.mode("errorifexists").text(folder)
    return folder


def write_delimited(df: DataFrame, folder: str, sep: str, null_token: str = NULL_TEXT) -> str:
    """Headerless, unquoted `sep`-separated text; NULL written as `null_token`."""
    return write_lines(delimited_lines(df, sep, null_token), folder)


def parse_delimited(lines: DataFrame, columns: list[str], sep: str,
                    null_token: str = NULL_TEXT) -> DataFrame:
    """Split `value` lines on `sep` keeping empty fields; `null_token` becomes NULL."""
    parts = split_keep_empty(F.col("value"), sep)
    return lines.select(*[
        F.nullif(F.get(parts, i), F.lit(null_token)).alias(c) for i, c in enumerate(columns)])


def row_dump_lines(df: DataFrame, brackets: str = "[]", null_text: str = "null") -> DataFrame:
    """Rows as `[a,b,...]` lines (or other brackets), NULL written as `null_text`."""
    fields = [F.coalesce(_as_text(df, c), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat(F.lit(brackets[0]), F.concat_ws(",", *fields), F.lit(brackets[1])).alias("value"))
