"""Line-oriented text inputs: files read as (line_id, value) rows.

A text file becomes one row per line, numbered in file order, so that a
loader can report a bad line by its number.  The same (line_id, value)
shape is what the jobs take, whether the lines come from files or from a
table that already holds them.  Parsing is done with built-in column
expressions (split, regex guards, try_cast), never per-row Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, value) for every line of the text files under `path`.

    line_id is unique and grows with the position inside each file, so a
    single file keeps its line order.  It comes from
    monotonically_increasing_id, which needs no shuffle.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), "value")


def strip_marks(col: str | Column = "value") -> Column:
    """Drop one leading byte-order mark (U+FEFF) and one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def split_fields(col: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def drop_trailing_empty(fields: Column) -> Column:
    """Remove empty fields from the end of an array (Java's split does this)."""
    rev = F.reverse(fields)
    nonempty = F.array_position(F.transform(rev, lambda x: x != F.lit("")), True)
    keep = F.when(nonempty == 0, F.lit(0)).otherwise(F.size(fields) - nonempty + 1)
    return F.when(keep == 0, F.array().cast("array<string>")).otherwise(F.slice(fields, F.lit(1), keep))


def delimited(lines: DataFrame, sep: str, columns: list[str], clean: bool = True) -> DataFrame:
    """Parse (line_id, value) lines into `columns`, with a field count.

    Returns line_id, value, fields (int) and one string column per name
    (NULL where the line is short).  Callers keep rows whose field count
    is right and report the rest.
    """
    text = strip_marks("value") if clean else F.col("value")
    parts = split_fields(text, sep)
    return lines.select(
        "line_id", "value", F.size(parts).cast("int").alias("fields"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(columns)])


def read_delimited(spark: SparkSession, path: str, sep: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a delimited text file.

    rows: line_id and one string column per name, for lines with exactly
    that many fields (trailing empty fields kept); rejects: line_id,
    value and field count of every other line.
    """
    parsed = delimited(read_lines(spark, path), sep, columns)
    rows = parsed.where(F.col("fields") == len(columns)).select("line_id", *columns)
    rejects = parsed.where(F.col("fields") != len(columns)).select("line_id", "value", "fields")
    return rows, rejects
