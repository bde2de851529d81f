"""Guarded publishing through a staging twin.

A result is loaded into `<target>_tmp`; if the staged row count is a
plausible fraction of the live table's, the two swap names, so the old
live rows become the next run's staging table.  A failed load raises
before any swap, a refused swap leaves the live table untouched, a
failed rename undoes the renames before it, and a run interrupted
between renames is repaired at the start of the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.sinks.tables import append_table, drop_table_entry, rename_table, table_exists, write_table
from tagloom.sources.jdbc import hash_slices, read_jdbc, write_jdbc

AUDIT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("live_rows", T.LongType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("published", T.BooleanType()),
])


# Every publish decision is appended here, refused swaps included.
AUDIT_TABLE = "publish_audit"


def staging_name(target: str) -> str:
    return f"{target}_tmp"


def old_name(target: str) -> str:
    return f"{target}_old"


def recover(spark: SparkSession, target: str) -> str | None:
    """Repair a swap that stopped between renames; returns what was done."""
    old, staging = old_name(target), staging_name(target)
    if not table_exists(spark, old):
        return None
    if not table_exists(spark, target):
        rename_table(spark, old, target)  # stopped after moving live aside: put it back
        return "restored live table"
    if not table_exists(spark, staging):
        rename_table(spark, old, staging)  # stopped after the new table went live: finish
        return "completed swap"
    drop_table_entry(spark, old)
    return "dropped stale old entry"


def row_count_ratio(live_rows: int, staged_rows: int) -> float:
    """Staged rows over live rows, or 1.0 when the live table is empty."""
    return 1.0 if live_rows == 0 else staged_rows / live_rows


def swap(spark: SparkSession, target: str) -> None:
    """live -> old, staging -> live, old -> staging; undo on failure."""
    steps = []
    if table_exists(spark, target):
        steps.append((target, old_name(target)))
        steps.append((staging_name(target), target))
        steps.append((old_name(target), staging_name(target)))
    else:
        steps.append((staging_name(target), target))
    done = []
    try:
        for a, b in steps:
            rename_table(spark, a, b)
            done.append((a, b))
    except Exception:
        for a, b in reversed(done):
            rename_table(spark, b, a)
        raise


def guarded_publish(df: DataFrame, target: str, min_ratio: float) -> DataFrame:
    """Stage `df` and make it live if staged/live rows > `min_ratio`; one audit row.

    The audit row is also appended, with the time, to the audit table.
    """
    spark = df.sparkSession
    recover(spark, target)
    live_rows = spark.table(target).count() if table_exists(spark, target) else 0
    staged = write_table(df, staging_name(target))
    staged_rows = staged.count()
    ratio = row_count_ratio(live_rows, staged_rows)
    published = ratio > min_ratio
    if published:
        swap(spark, target)
    audit = spark.createDataFrame([(target, live_rows, staged_rows, float(ratio), published)], AUDIT_SCHEMA)
    append_table(audit.withColumn("published_at", F.current_timestamp()), AUDIT_TABLE)
    return audit


SERVING_URL_KEY = "spark.tagloom.serving.url"


def read_published(spark: SparkSession, target: str, slices: int = 8, key: str = "user_id") -> DataFrame:
    """Read a published table back for checks and downstream extracts.

    When the session names a serving database (`spark.tagloom.serving.url`),
    the table is read over JDBC in `slices` parallel slices, one hash
    predicate on `key` each.  Otherwise the catalog table is read
    directly; its files already split into parallel tasks.
    """
    url = spark.conf.get(SERVING_URL_KEY, None)
    if url:
        return read_jdbc(spark, url, target, predicates=hash_slices(key, slices))
    return spark.table(target)


def missing_text_to_null(df: DataFrame, token: str = "NULL") -> DataFrame:
    """Turn the text `token` into SQL NULL in every string column."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit(token)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in df.schema.fields])


def export_to_staging(df: DataFrame, url: str, target: str, properties: dict[str, str] | None = None,
                      writers: int = 15) -> None:
    """Empty the serving database's staging twin of `target` and load `df` into it.

    The text NULL becomes SQL NULL; `writers` parallel connections insert
    in batches.  Swapping the twin live is the database's rename, after
    the same row-count guard as `guarded_publish`.
    """
    write_jdbc(missing_text_to_null(df), url, staging_name(target), properties, writers=writers, truncate=True)
