"""Reading the jobs' input tables.

Inputs are parquet tables laid out as `<folder>/<name>.parquet`; every
reader selects only the columns a job needs so that the scan prunes
columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USERS = "user_info"
ORDERS = "air_orders"
SEGMENTS = "air_segments"
PINGS = "geo_pings"
PHONE_PREFIXES = "phone_prefixes"
REGION_CODE_LINES = "region_code_lines"
AIRPORT_SHEET_ROWS = "airport_sheet_rows"
FRESHNESS_RULES = "freshness_rules"
TABLE_META = "table_meta"
ETL_LOG_LINES = "etl_log_lines"
PUBLISH_AUDIT = "publish_audit"
RESIDENT_CITY_SNAPSHOTS = "resident_city_snapshots"
TRAVEL_COUNT_LINES = "travel_count_lines"
VISIT_DUMP_LINES = "visit_dump_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one input table, optionally projecting to `columns`."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, name: str, columns=None) -> DataFrame:
    """Read a catalog table by qualified or bare name."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def sql_over_views(spark: SparkSession, query: str, views: dict[str, DataFrame],
                   args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over DataFrames registered as temporary views.

    Values go in as named parameters (`:name` in the query), never as
    text pasted into it, so dates stay typed.  The query is analysed when
    it is created, so the result stays valid after the views are dropped.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query, args=args or {})
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC folder, as written by earlier warehouse jobs."""
    return spark.read.orc(path)


class Inputs:
    """Lazy accessors for the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    def users(self) -> DataFrame:
        return self.read(USERS)

    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    def segments(self) -> DataFrame:
        return self.read(SEGMENTS)

    def pings(self) -> DataFrame:
        return self.read(PINGS)

    def phone_prefixes(self) -> DataFrame:
        return self.read(PHONE_PREFIXES)
