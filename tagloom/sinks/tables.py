"""Catalog tables whose data folders are never rewritten in place.

Every write lands in a fresh folder under the session's output folder,
and the table name is then pointed at it.  "Overwrite" therefore means
"the name now resolves to the new rows only": readers never see a
half-written or half-deleted folder, a failed write leaves the previous
version untouched, and no job deletes data it did not create in the
same run.  Earlier versions are left for the storage retention policy.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import output_path

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def fresh_folder(spark: SparkSession, dataset: str) -> str:
    """A new, never used folder for one write of `dataset`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return output_path(spark, dataset.replace(".", "/"), f"run-{stamp}-{uuid.uuid4().hex[:10]}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_check_name(name))


def _release_name(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry `name` if it is one of ours (an external table).

    Dropping an external table leaves its files in place.  A managed
    table of that name belongs to someone else and dropping it would
    delete its data, so that is refused.
    """
    if not table_exists(spark, name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind and kind.upper() == "MANAGED":
        raise RuntimeError(f"{name} is a managed table; refusing to replace it")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def _writer(df: DataFrame, fmt: str, partition_by=None, options=None):
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def write_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by=None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Replace table `name` as a whole with the rows of `df`; return the table.

    Drops the catalog entry (data folders stay) and recreates it over a
    fresh folder, so a schema change is fine.
    """
    spark = df.sparkSession
    _check_name(name)
    folder = fresh_folder(spark, name)
    _writer(df, fmt, partition_by, options).save(folder)
    _release_name(spark, name)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt}{opts}{parts} LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to `name`, creating the table on first use."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        return write_table(df, name, fmt)
    df.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


def write_snapshot(df: DataFrame, name: str, period: str, period_column: str = "period",
                   fmt: str = "parquet") -> DataFrame:
    """Store `df` as the snapshot of `period`; a rerun replaces only that period.

    The table is partitioned by `period_column`; each run's rows go to a
    fresh folder that becomes the period's partition.  Returns the
    period's rows as stored.
    """
    spark = df.sparkSession
    _check_name(name)
    rows = df.drop(period_column) if period_column in df.columns else df
    if not table_exists(spark, name):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        base = fresh_folder(spark, name)
        spark.sql(f"CREATE TABLE {name} ({schema}, `{period_column}` string) USING {fmt} "
                  f"PARTITIONED BY ({period_column}) LOCATION '{base}'")
    folder = fresh_folder(spark, f"{name}.{period_column}_{period}")
    _writer(rows, fmt).save(folder)
    spec = f"PARTITION ({period_column} = '{period}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).where(F.col(period_column) == F.lit(period))


def write_snapshots(df: DataFrame, name: str, periods: list[str], period_column: str = "period",
                    fmt: str = "parquet") -> DataFrame:
    """Store `df` as the snapshots of all `periods` at once; other periods stay as they are.

    One write makes a folder per period, which then becomes its partition.  A
    period without rows loses the rows it had.  Returns the rows as stored.
    """
    spark = df.sparkSession
    _check_name(name)
    columns = [f for f in df.schema.fields if f.name != period_column]
    folder = fresh_folder(spark, name)
    stored = df.where(F.col(period_column).isin(periods)).hint("rebalance", period_column)
    _writer(stored, fmt, [period_column]).save(folder)
    if not table_exists(spark, name):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {name} ({schema}, `{period_column}` string) USING {fmt} "
                  f"PARTITIONED BY ({period_column}) LOCATION '{fresh_folder(spark, name)}'")
    full = {r[0] for r in spark.read.format(fmt).schema(df.schema).load(folder).select(period_column).distinct().collect()}
    for period in periods:
        spec = f"PARTITION ({period_column} = '{period}')"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
        if period in full:
            spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{folder}/{period_column}={period}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).where(F.col(period_column).isin(periods)).select(*df.columns)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_check_name(old)} RENAME TO {_check_name(new)}")


def drop_table_entry(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry of ours; its data folder stays."""
    _release_name(spark, _check_name(name))
