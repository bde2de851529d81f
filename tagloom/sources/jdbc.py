"""JDBC reads and writes for serving databases.

Reads split the query into parallel slices (a numeric partition column
with bounds, or one predicate per slice); writes batch inserts from a
bounded number of partitions so the database sees a fixed number of
connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              slices: int = 8, predicates: list[str] | None = None) -> DataFrame:
    """Read a table or `(query) alias` in parallel slices."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=slices, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def hash_slices(column: str, slices: int) -> list[str]:
    """One predicate per slice over a text key, for `read_jdbc(predicates=...)`."""
    return [f"MOD(CRC32({column}), {slices}) = {i}" for i in range(slices)]


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               writers: int = 15, batch_size: int = 5000, truncate: bool = False) -> None:
    """Insert rows with `writers` parallel connections; `truncate` empties the table first."""
    w = df.repartition(writers).write.option("batchsize", batch_size)
    if truncate:
        w = w.mode("overwrite").option("truncate", "true")
    else:
        w = w.mode("append")
    w.jdbc(url, table, properties=dict(properties or {}))
