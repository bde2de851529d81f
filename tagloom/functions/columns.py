"""Scalar column operators.

Each function returns a Column built from Spark's built-in expressions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.config import COERCE_FALLBACKS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def phone_prefix(col, n: int = 7) -> Column:
    """The first `n` characters of a phone; NULL stays NULL, shorter stays whole."""
    return F.substring(_c(col), 1, n)


def is_blank(col) -> Column:
    """True for SQL NULL and ''."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def pack_ticket(time, dep, arr) -> Column:
    """`yyyy-MM-dd HH:mm:ss|origin,destination`; NULL if any part is NULL."""
    return F.concat(F.date_format(_c(time), "yyyy-MM-dd HH:mm:ss"), F.lit("|"),
                    _c(dep), F.lit(","), _c(arr))


def unpack_ticket(col) -> Column:
    """Inverse of `pack_ticket`: struct(dep_time, dep_city, arr_city).

    The first and last comma-separated cities are origin and destination;
    a time that does not parse gives a NULL dep_time.
    """
    c = _c(col)
    parts = F.split(c, r"\|", 2)
    cities = F.split(F.get(parts, 1), ",", -1)
    return F.struct(
        F.try_to_timestamp(F.get(parts, 0), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("dep_time"),
        F.get(cities, 0).alias("dep_city"),
        F.get(cities, F.size(cities) - 1).alias("arr_city"),
    )


def mentions(text, name) -> Column:
    """Case-sensitive literal substring test; an empty or NULL name never matches."""
    t, n = _c(text), _c(name)
    return F.coalesce((F.length(n) > 0) & t.contains(n), F.lit(False))


def wall_clock(value) -> Column:
    """A timestamp without time zone holding the wall-clock value of a date or datetime.

    Built from text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = _dt.datetime.combine(value, _dt.time()).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def plus_hours(col, hours: int) -> Column:
    return _c(col) + F.make_dt_interval(hours=F.lit(hours))


def age_hours(col, as_of) -> Column:
    """Whole hours from `col` to `as_of`, truncated toward zero.

    A date counts from midnight; the result is negative when `col` is later.
    """
    start = _c(col).cast("timestamp_ntz")
    end = as_of if isinstance(as_of, Column) else wall_clock(as_of)
    return F.timestamp_diff("HOUR", start, end)


def bucketize(col, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first edge that the value is strictly below, else the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _c(col)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def split_keep_empty(col, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    import re
    return F.split(_c(col), re.escape(sep), -1)


# Text accepted by the typed loader for each type.  Anything else takes
# the type's fallback, as the source loaders' parsers reject it.
_COERCE_PATTERNS = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "boolean": r"^(?i)(true|false)\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}


def coerce(col, type_name: str, fallback=None) -> Column:
    """Cast text to `type_name`, using `fallback` for NULL or bad input.

    Types: string, int, bigint, double, boolean, timestamp.  The default
    fallbacks are those of `tagloom.config.COERCE_FALLBACKS`.  A guard
    pattern keeps Spark's lenient casts (leading spaces, 'yes', bare
    dates) out, and a calendar-invalid time takes the fallback.
    """
    c = _c(col)
    fb = COERCE_FALLBACKS[type_name] if fallback is None else fallback
    if type_name == "string":
        return F.coalesce(c.cast("string"), F.lit(fb))
    spark_type = {"int": "int", "bigint": "bigint", "double": "double",
                  "boolean": "boolean", "timestamp": "timestamp_ntz"}[type_name]
    text = c.cast("string")
    parsed = F.when(text.rlike(_COERCE_PATTERNS[type_name]), text.try_cast(spark_type))
    lit = wall_clock(fb) if type_name == "timestamp" else F.lit(fb)
    return F.coalesce(parsed, lit.cast(spark_type))


def coerce_columns(df: DataFrame, types: dict[str, str],
                   fallbacks: dict[str, object] | None = None) -> DataFrame:
    """Apply `coerce` to each named column, keeping the others unchanged."""
    fallbacks = fallbacks or {}
    return df.select(*[
        coerce(name, types[name], fallbacks.get(name)).alias(name) if name in types else F.col(name)
        for name in df.columns
    ])
