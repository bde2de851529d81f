"""Session settings and the shared output folder.

Jobs write intermediate and result tables under one shared folder.  On a
cluster that folder is the one named by `spark.checkpoint.dir` (shared
storage every executor can reach).  A session may override it with
`spark.tagloom.output.dir`; without either, the catalog's warehouse folder is
used, which must then be shared storage unless the session runs on one machine.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tagloom.output.dir"

# Settings that the jobs are written for: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from measured
# sizes) and a fixed session time zone so that date arithmetic on
# timestamps without zone never shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state on local disk (RocksDB) with changelog checkpoints, so
    # large keyed state does not live in executor memory.  A query keeps the
    # provider recorded in its checkpoint when it restarts.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tagloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or None


def _is_machine_local(path: str) -> bool:
    scheme = path.partition(":")[0] if ":" in path else ""
    return scheme in ("", "file")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and text outputs.

    A folder that a setting names is taken as shared storage.  The catalog's
    warehouse folder, the last resort, is by default a folder of the machine
    that started the session; on a cluster the executors would write to
    folders of their own, so that case raises an error.
    """
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/tagloom"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    check_shared(spark.sparkContext.master, warehouse)
    return warehouse + "/tagloom"


def check_shared(master: str, folder: str) -> None:
    """Refuse a machine-local output folder unless everything runs on one machine."""
    if not re.match(r"local(\[|$)", master) and _is_machine_local(folder):
        raise ValueError(f"{folder} is a folder of one machine, but the session runs on {master}: "
                         f"set spark.checkpoint.dir or {OUTPUT_DIR_KEY} to shared storage")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's scratch output, never reused."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise `df` so later stages restart from it, not from its inputs.

    The rows are written as parquet under the shared output folder and read
    back, so later steps read only the columns they use and a lost executor
    costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = run_folder(spark, "lineage")
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
