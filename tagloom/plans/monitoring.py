"""Data-quality monitors: table freshness, metadata age, ETL log errors, alerts.

The rule table is configuration (a few dozen rows), so it is read on the
driver to decide which tables to scan.  Each watched column is read
pruned to itself, and a fresh table answers from its last days only (a
pushed filter that skips older files and row groups), so a monitor run
does not rescan large tables.  Log lines are counted with a partial aggregation per file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tagloom.config import LOG_ERROR_PATTERN, PUBLISH_MIN_RATIO
from tagloom.functions.columns import age_hours, wall_clock

DATA_RULE_KINDS = ("replica", "hourly", "daily", "daily_by_date")
# Newest values are looked for among this recent span first.
RECENT_WINDOW = _dt.timedelta(days=7)
META_RULE_KINDS = {"table_update": "update_time", "table_create": "create_time"}

NEWEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("time_column", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("newest", T.TimestampNTZType()),
])


def _status(age: F.Column, readable: F.Column, threshold: F.Column) -> F.Column:
    return (F.when(~readable, F.lit("unreadable"))
             .when(age.isNull(), F.lit("empty"))
             .when(age >= threshold, F.lit("stale"))
             .otherwise(F.lit("ok")))


def _as_datetime(value):
    """A date counts from midnight; a time stays as it is; other values are not times."""
    if value is None or isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime.combine(value, _dt.time())
    return None


def newest_values(spark: SparkSession, targets: list[tuple[str, str]],
                  open_table: Callable[[str], DataFrame],
                  recent_from: _dt.datetime | None = None) -> DataFrame:
    """(table_name, time_column, readable, newest) for each named table and column.

    `open_table(name)` returns the table or raises when it does not exist.
    A missing column makes only that pair unreadable.  `recent_from` lets
    fresh tables answer from their recent rows only.  A date counts from
    midnight; NULL values are ignored, so an all-NULL column gives NULL.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in targets:
        by_table.setdefault(table, []).append(column)
    rows = []
    for table, columns in sorted(by_table.items()):
        try:
            df = open_table(table)
        except AnalysisException:
            rows += [(table, c, False, None) for c in columns]
            continue
        present = [c for c in dict.fromkeys(columns) if c in df.columns]
        found = {c: _as_datetime(v) for c, v in newest_of_columns(df, present, recent_from).items()}
        rows += [(table, c, c in found, found.get(c)) for c in columns]
    return spark.createDataFrame(rows, NEWEST_SCHEMA)


def _bound_literal(data_type: T.DataType, bound: _dt.datetime):
    if isinstance(data_type, T.DateType):
        return F.lit(bound.date())
    if isinstance(data_type, T.TimestampNTZType):
        return wall_clock(bound)
    return None


def newest_of_columns(df: DataFrame, columns: list[str], recent_from: _dt.datetime | None) -> dict:
    """The largest non-NULL value of each column, in one job for a fresh table.

    Rows recent in any column are read once (the OR of the bounds is a
    pushed filter); a column with no recent value is then read in full,
    together with the other such columns.
    """
    if not columns:
        return {}
    bounds = {c: _bound_literal(df.schema[c].dataType, recent_from) if recent_from else None for c in columns}
    found = {}
    recent = [c for c in columns if bounds[c] is not None]
    if recent:
        cond = None
        for c in recent:
            term = F.col(c) >= bounds[c]
            cond = term if cond is None else cond | term
        got = df.where(cond).agg(*[F.max(F.when(F.col(c) >= bounds[c], F.col(c))).alias(c) for c in recent]).first()
        found = {c: got[c] for c in recent if got[c] is not None}
    rest = [c for c in columns if c not in found]
    if rest:
        got = df.agg(*[F.max(c).alias(c) for c in rest]).first()
        found.update({c: got[c] for c in rest})
    return found


def newest_value(df: DataFrame, column: str, recent_from: _dt.datetime | None):
    """The largest non-NULL value of `column`.

    If any value is at or after `recent_from`, the largest value is among
    those rows, so the maximum is taken over them first: the bound is a
    pushed filter that skips older files, row groups and date partitions.
    Only a column with no recent value is scanned in full.
    """
    lit = _bound_literal(df.schema[column].dataType, recent_from) if recent_from else None
    if lit is not None:
        recent = df.where(F.col(column) >= lit).agg(F.max(column)).first()[0]
        if recent is not None:
            return recent
    return df.agg(F.max(column)).first()[0]


def data_freshness(spark: SparkSession, rules: DataFrame, open_table: Callable[[str], DataFrame],
                   as_of: _dt.datetime) -> DataFrame:
    """(rule_id, table_name, kind, newest, age_hours, status) per enabled data rule."""
    active = rules.where(F.col("enabled") & F.col("kind").isin(list(DATA_RULE_KINDS)))
    targets = [(r["table_name"], r["time_column"])
               for r in active.select("table_name", "time_column").distinct().collect()]
    newest = newest_values(spark, targets, open_table, as_of - RECENT_WINDOW)
    # One row per rule target, built from a list already on the driver.
    j = active.join(F.broadcast(newest), ["table_name", "time_column"], "left")
    age = age_hours("newest", wall_clock(as_of))
    readable = F.coalesce(F.col("readable"), F.lit(False))
    return j.select(
        "rule_id", "table_name", "kind",
        F.when(readable, F.col("newest")).alias("newest"),
        F.when(readable, age).alias("age_hours"),
        _status(age, readable, F.col("stale_at_hours")).alias("status"))


def table_freshness(rules: DataFrame, meta: DataFrame) -> DataFrame:
    """(rule_id, table_name, kind, age_hours, status, last_time) per enabled metadata rule.

    The time is the table's update or creation time by rule kind, and
    the age runs to the moment the metadata snapshot was read.
    """
    active = rules.where(F.col("enabled") & F.col("kind").isin(list(META_RULE_KINDS)))
    m = meta.select("table_name", "create_time", "update_time", "observed_at",
                    F.lit(True).alias("_found"))
    j = active.join(m, "table_name", "left")
    time = F.when(F.col("kind") == "table_update", F.col("update_time")).otherwise(F.col("create_time"))
    age = age_hours(time, F.col("observed_at"))
    readable = F.col("_found").isNotNull()
    status = _status(age, readable, F.col("stale_at_hours"))
    return j.select(
        "rule_id", "table_name", "kind",
        F.when(status.isin("ok", "stale"), age).alias("age_hours"),
        status.alias("status"),
        time.cast("timestamp_ntz").alias("last_time"))


def publish_history(audit: DataFrame) -> DataFrame:
    """Publish decisions with how often in a row the target was refused and since when its rows are live.

    Copies of a decision, as retried appends leave them, count once.
    """
    so_far = Window.partitionBy("target").orderBy("decided_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Refusals since the last published decision share its number.
    since_live = Window.partitionBy("target", "publishes").orderBy("decided_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (audit.select("target", "decided_at", "live_rows", "staged_rows", "ratio", "published").distinct()
            .withColumn("publishes", F.count(F.when(F.col("published"), 1)).over(so_far))
            .withColumn("live_since", F.max(F.when(F.col("published"), F.col("decided_at"))).over(so_far))
            .withColumn("refused_in_a_row", F.count(F.when(~F.col("published"), 1)).over(since_live))
            .select("target", "decided_at", "live_rows", "staged_rows", "ratio", "published", "refused_in_a_row", "live_since"))


def log_error_count(lines: DataFrame, pattern: str = LOG_ERROR_PATTERN) -> DataFrame:
    """(log_file, error_lines, alert): lines containing `pattern` per file.

    The pattern is a case-sensitive literal; a line with two matches
    counts once.  Files with no error line are listed with 0.
    """
    hit = F.col("value").contains(F.lit(pattern))
    return (lines.groupBy("log_file")
                 .agg(F.count(F.when(hit, 1)).alias("error_lines"))
                 .withColumn("alert", F.col("error_lines") > 0))


ALERT_COLUMNS = ["check_kind", "rule_id", "name", "status", "last_time", "message"]
_BREACH = ("stale", "empty", "unreadable")


def _message(kind: str) -> F.Column:
    last = F.coalesce(F.date_format("last_time", "yyyy-MM-dd HH:mm:ss"), F.lit("unknown"))
    if kind == "log":
        return F.format_string("log file %s has %d error lines", F.col("name"), F.col("_n"))
    return F.format_string("rule %d: table %s is %s, last time %s",
                           F.col("rule_id"), F.col("name"), F.col("status"), last)


def alert_report(data_checks: DataFrame, meta_checks: DataFrame, log_counts: DataFrame) -> DataFrame:
    """One row per freshness breach, unreadable source or log file with errors."""
    rules = (data_checks.select("rule_id", "table_name", "status", F.col("newest").alias("last_time"))
             .unionByName(meta_checks.select("rule_id", "table_name", "status", "last_time"))
             .where(F.col("status").isin(list(_BREACH))))
    rule_rows = rules.select(
        F.lit("rule").alias("check_kind"), F.col("rule_id").cast("int").alias("rule_id"),
        F.col("table_name").alias("name"), "status",
        F.col("last_time").cast("timestamp_ntz").alias("last_time"))
    rule_rows = rule_rows.withColumn("message", _message("rule"))
    logs = log_counts.where("alert").select(
        F.lit("log").alias("check_kind"), F.lit(None).cast("int").alias("rule_id"),
        F.col("log_file").alias("name"), F.lit("error_lines").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("last_time"), F.col("error_lines").alias("_n"))
    logs = logs.withColumn("message", _message("log")).drop("_n")
    return rule_rows.unionByName(logs).select(*ALERT_COLUMNS)


def feed_day_gaps(days: dict[str, DataFrame], first: _dt.date, until: _dt.date, thin: float = PUBLISH_MIN_RATIO) -> DataFrame:
    """(table_name, day, row_count, usual, status): every day of each feed from `first` to before `until`.

    `days` has a table of one date column per feed.  A day without rows is
    missing; one with at most `thin` times the feed's daily mean is thin.
    """
    length = (until - first).days
    calendar = next(iter(days.values())).sparkSession.range(length).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    found = None
    for name, table in days.items():
        table = table.toDF("day")
        counts = table.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(until))).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
        part = calendar.join(counts, "day", "left").select(F.lit(name).alias("table_name"), "day", F.coalesce("n", F.lit(0)).alias("row_count"))
        found = part if found is None else found.unionByName(part)
    usual = F.sum("row_count").over(Window.partitionBy("table_name")) / F.lit(length)  # a row per day
    status = F.when(F.col("row_count") == 0, "missing").when(F.col("row_count") <= thin * F.col("usual"), "thin").otherwise("ok")
    return found.withColumn("usual", usual).withColumn("status", status)


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names, for tests.
TABLE_FRESHNESS_SQL = """
WITH j AS (
  SELECT r.rule_id, r.table_name, r.kind, r.stale_at_hours, m.table_name IS NOT NULL AS found,
         CAST(trunc((epoch(m.observed_at) - epoch(CASE WHEN r.kind = 'table_update' THEN m.update_time
                                                        ELSE m.create_time END)) / 3600) AS BIGINT) AS age
  FROM freshness_rules r LEFT JOIN table_meta m ON m.table_name = r.table_name
  WHERE r.enabled AND r.kind IN ('table_update', 'table_create')),
s AS (SELECT *, CASE WHEN NOT found THEN 'unreadable' WHEN age IS NULL THEN 'empty'
                     WHEN age >= stale_at_hours THEN 'stale' ELSE 'ok' END AS status FROM j)
SELECT rule_id, table_name, kind, CASE WHEN status IN ('ok', 'stale') THEN age END AS age_hours, status
FROM s
"""

LOG_ERROR_COUNT_SQL = """
SELECT log_file, count(*) FILTER (WHERE contains(value, 'error_msg')) AS error_lines,
       count(*) FILTER (WHERE contains(value, 'error_msg')) > 0 AS alert
FROM etl_log_lines GROUP BY log_file
"""

PUBLISH_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT target, decided_at, live_rows, staged_rows, ratio, published FROM publish_audit),
l AS (SELECT d.*, (SELECT max(p.decided_at) FROM d p
                   WHERE p.target = d.target AND p.published AND p.decided_at <= d.decided_at) AS live_since FROM d)
SELECT l.*, (SELECT count(*) FROM d r WHERE r.target = l.target AND NOT r.published AND r.decided_at <= l.decided_at
             AND (l.live_since IS NULL OR r.decided_at > l.live_since)) AS refused_in_a_row
FROM l
"""

FEED_DAY_GAPS_SQL = """
WITH r AS (SELECT 'air_orders' AS table_name, dt AS day FROM air_orders UNION ALL SELECT 'air_segments', dt FROM air_segments
           UNION ALL SELECT 'geo_pings', event_date FROM geo_pings),
c AS (SELECT t.table_name, CAST(d AS DATE) AS day
      FROM (VALUES ('air_orders'), ('air_segments'), ('geo_pings')) t(table_name), generate_series(DATE '2025-12-01', DATE '2026-11-30', INTERVAL 1 DAY) g(d)),
n AS (SELECT c.table_name, c.day, count(r.day) AS row_count FROM c LEFT JOIN r ON r.table_name = c.table_name AND r.day = c.day GROUP BY 1, 2),
u AS (SELECT *, sum(row_count) OVER (PARTITION BY table_name) / 365.0::DOUBLE AS usual FROM n)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count <= 0.1::DOUBLE * usual THEN 'thin' ELSE 'ok' END AS status FROM u
"""
