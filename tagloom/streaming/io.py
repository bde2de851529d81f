"""Stream sources, exactly-once sinks and the readers of their results.

Sources are parquet folders read as file streams (new files are new
rows).  Rows and results are kept in one of two forms, both safe to replay
after an executor or driver loss:

* stored batches, for rows that are only ever added: each micro-batch has a
  folder that counts once it is complete, so readers never see a replayed
  or half-written batch twice;
* a latest-value log, for running totals: every micro-batch appends the
  updated totals with its batch id, and readers keep the latest total
  per key.  A replayed batch restarts from the committed state and
  writes the same totals again, so a repeat changes nothing.

Checkpoints and state live under a folder the caller passes, which on a
cluster belongs on shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table folder (or a single parquet file) as a stream.

    The schema is taken from the data unless given.  A single file is
    streamed as its folder filtered to that file name.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def latest_value_writer(path: str, on_batch: Callable[[DataFrame, int], None] | None = None):
    """foreachBatch function appending each batch's updated rows under its batch id.

    The log is partitioned by batch id, so readers that start from a
    snapshot skip the batches it already covers.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("append").partitionBy("batch_id").parquet(path))
        if on_batch is not None:
            on_batch(batch, batch_id)
    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    folder, fs = _fs(spark, path)
    return fs.exists(folder)


def _committed(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """(number, folder) of the folders `prefix=number-...` under `path` that were written to the end, in order.

    A folder counts once its write committed (its _SUCCESS marker exists), so
    a write that stopped half-way is never read.
    """
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            folder = status.getPath().toString()
            if _exists(spark, folder + "/_SUCCESS"):
                found.append((int(name.split("=", 1)[1].split("-", 1)[0]), folder))
    return sorted(found)


def _snapshots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(upto, folder) of the complete snapshots of a log, oldest first."""
    return _committed(spark, path + SNAPSHOT_SUFFIX, "upto")


def store_batch(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store a micro-batch's rows once; a batch that is repeated finds them stored and changes nothing."""
    if batch_id not in dict(_committed(batch.sparkSession, path, "batch")):
        batch.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/batch={batch_id}-{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str, first: int = 0, last: int | None = None) -> DataFrame:
    """The stored rows of the batches from `first` to `last`."""
    folders = [f for k, f in dict(_committed(spark, path, "batch")).items() if k >= first and (last is None or k <= last)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("batch")


SNAPSHOT_SUFFIX = "_snapshots"


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                empty_schema: StructType, before_batch: int | None = None,
                with_batch: bool = False) -> DataFrame:
    """The latest row per key of a latest-value log (optionally of batches before one).

    Starts from the newest complete snapshot that the bound allows and
    reads only the log's later batches.
    """
    snaps = [(u, f) for u, f in _snapshots(spark, path) if before_batch is None or u < before_batch]
    upto = snaps[-1][0] if snaps else None
    cols = [*keys, *values, "batch_id"]
    parts = []
    if _exists(spark, path):
        log = spark.read.schema(StructType([*empty_schema.fields, StructField("batch_id", LongType())])).parquet(path)
        if upto is not None:
            log = log.where(F.col("batch_id") > upto)
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        parts.append(log.select(*cols))
    if snaps:
        parts.append(spark.read.parquet(snaps[-1][1]).select(*cols))
    if not parts:
        return spark.createDataFrame([], empty_schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    out = [*keys, *[F.col(f"_v.{v}").alias(v) for v in values]]
    if with_batch:
        out.append(F.col("_v.batch_id").alias("batch_id"))
    return latest.select(*out)


def compact_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                   empty_schema: StructType) -> int | None:
    """Write the latest row per key, up to a committed batch, as a new snapshot.

    Batches run one after another, so every batch before the newest one
    in the log has finished writing; the snapshot covers up to that one
    and may run while the stream is running.  Returns the batch id it
    covers, or None when there is nothing new to cover.  Older log
    partitions stay on storage and are no longer read.
    """
    if not _exists(spark, path):
        return None
    newest = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    snaps = _snapshots(spark, path)
    if newest is None or newest - 1 < 0 or (snaps and snaps[-1][0] >= newest - 1):
        return None
    upto = newest - 1
    latest = read_latest(spark, path, keys, values, empty_schema, before_batch=upto + 1, with_batch=True)
    folder = f"{path}{SNAPSHOT_SUFFIX}/upto={upto}-{uuid.uuid4().hex[:8]}"
    latest.write.mode("errorifexists").parquet(folder)
    return upto


def start(writer, state_dir: str, name: str, once: bool = True,
          interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint under `state_dir`.

    `once` processes everything available now (possibly in several
    micro-batches) and stops; otherwise the query runs every `interval`.
    """
    w = writer.option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval or "1 minute")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
