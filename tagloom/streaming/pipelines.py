"""Streaming pipelines: each has a `start_*` that launches the query and a
`read_*` that turns what the query has committed into the signal.

State is keyed so that no key collects an unbounded group: running
counts per (user, city) or per log file, and seen city-days per (user, city,
day).  Pings of the visit timeline, orders and segments are stored as tables
instead, from which a batch reads what it needs.  The readers finish the work that needs the whole key space (shares per user, the
link between consecutive hours) as ordinary batch aggregations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagloom.config import LEGACY_ACTIVE_DAY_WEIGHT, LOG_ERROR_PATTERN, NULL_TEXT, TICKETED_STATUSES
from tagloom.operators import trips
from tagloom.operators.relational import document_keys, heavy_values
from tagloom.sinks import notify
from tagloom.streaming import io


def _kept(pings: DataFrame, ping_since: _dt.date) -> DataFrame:
    return pings.where((F.col("event_date") >= F.lit(ping_since)) & (F.col("user_id") != F.lit(NULL_TEXT)))


def _rate(counts: DataFrame, count: str, weight: float) -> DataFrame:
    total = F.sum(count).over(Window.partitionBy("user_id"))
    return counts.withColumn("rate", F.lit(float(weight)) * F.col(count) / total)


# ------------------------------------------------------------ ping signal

PING_COUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("pings", T.LongType())])


def start_ping_evidence(pings: DataFrame, state_dir: str, ping_since: _dt.date,
                        once: bool = True) -> StreamingQuery:
    """Running ping counts per (user, city) of the kept pings, late rows included."""
    counts = _kept(pings, ping_since).groupBy("user_id", "city").agg(F.count(F.lit(1)).alias("pings"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        io.latest_value_writer(f"{state_dir}/ping_counts"))
    return io.start(writer, state_dir, "ping_counts", once)


def read_ping_evidence(spark: SparkSession, state_dir: str, weight: float = 0.5) -> DataFrame:
    """(user_id, city, rate): a city's share of the user's counted pings, times `weight`."""
    counts = io.read_latest(spark, f"{state_dir}/ping_counts", ["user_id", "city"], ["pings"],
                            PING_COUNT_SCHEMA)
    return _rate(counts, "pings", weight).select("user_id", "city", "rate")


# ------------------------------------------------------- active-day signal

DAY_COUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("days", T.LongType())])


def start_active_days(pings: DataFrame, state_dir: str, ping_since: _dt.date,
                      once: bool = True) -> StreamingQuery:
    """Running count of distinct city-days per (user, city).

    The state store remembers every (user, city, day) already seen, so a
    repeated or late ping of a counted day changes nothing.
    """
    days = (_kept(pings, ping_since).select("user_id", "city", "event_date")
            .dropDuplicates(["user_id", "city", "event_date"])
            .groupBy("user_id", "city").agg(F.count(F.lit(1)).alias("days")))
    writer = days.writeStream.outputMode("update").foreachBatch(
        io.latest_value_writer(f"{state_dir}/day_counts"))
    return io.start(writer, state_dir, "day_counts", once)


def read_active_days(spark: SparkSession, state_dir: str,
                     weight: float = LEGACY_ACTIVE_DAY_WEIGHT) -> DataFrame:
    """(user_id, city, rate): share of the user's city-days; blank cities only in the denominator."""
    counts = io.read_latest(spark, f"{state_dir}/day_counts", ["user_id", "city"], ["days"],
                            DAY_COUNT_SCHEMA)
    rated = _rate(counts, "days", weight)
    return rated.where(F.col("city").isNotNull() & (F.col("city") != "")).select("user_id", "city", "rate")


# ------------------------------------------------------------ log errors

LOG_COUNT_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("error_lines", T.LongType())])


def _alert_on_first_error(spark: SparkSession, state_dir: str):
    """Per batch: deliver an alert for each file whose error count just turned positive."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = io.read_latest(spark, f"{state_dir}/log_counts", ["log_file"], ["error_lines"],
                                LOG_COUNT_SCHEMA, before_batch=batch_id)
        before = before.withColumnRenamed("error_lines", "_before")
        turned = (batch.where(F.col("error_lines") > 0)
                  .join(before, "log_file", "left")
                  .where(F.coalesce(F.col("_before"), F.lit(0)) == 0)
                  .select(F.lit("log").alias("check_kind"), F.col("log_file").alias("name"),
                          "error_lines", F.lit(batch_id).cast("bigint").alias("batch_id")))
        if not turned.isEmpty():
            notify.deliver(turned)
    return on_batch


def start_log_error_count(lines: DataFrame, state_dir: str, pattern: str = LOG_ERROR_PATTERN,
                          once: bool = True) -> StreamingQuery:
    """Running count of error lines per log file; alerts when a file's count turns positive."""
    counts = lines.groupBy("log_file").agg(
        F.count(F.when(F.col("value").contains(F.lit(pattern)), 1)).alias("error_lines"))
    spark = lines.sparkSession
    writer = counts.writeStream.outputMode("update").foreachBatch(
        io.latest_value_writer(f"{state_dir}/log_counts", _alert_on_first_error(spark, state_dir)))
    return io.start(writer, state_dir, "log_counts", once)


def read_log_error_count(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = io.read_latest(spark, f"{state_dir}/log_counts", ["log_file"], ["error_lines"],
                            LOG_COUNT_SCHEMA)
    return counts.withColumn("alert", F.col("error_lines") > 0)


# ------------------------------------------------------ own order counts

FILED_SCHEMA = "order_id string, user_id string, passenger_uid string, dt date, is_order boolean"
OWN_LEG_SCHEMA = "user_id string, order_id string, dt date"


def start_own_order_counts(orders: DataFrame, segments: DataFrame, users: DataFrame, state_dir: str,
                           bound: _dt.date, once: bool = True) -> StreamingQuery:
    """Own legs of in-window ticketed orders, from an order stream and a segment stream.

    Both streams are stored as they arrive.  A batch joins its new orders to
    all segments so far, and its new segments to the orders before it, so each
    match is found once, however late one side is.  No history is kept in the
    stream's state, and a repeated batch finds its rows and legs stored.
    """
    blank = F.lit(None).cast("string")
    o = (orders.where(F.col("status").isin(list(TICKETED_STATUSES)) & (F.col("dt") >= F.lit(bound)))
               .select("order_id", "user_id", blank.alias("passenger_uid"), "dt", F.lit(True).alias("is_order")))
    s = (segments.where(F.col("dt") >= F.lit(bound))
                 .select("order_id", blank.alias("user_id"), "passenger_uid", "dt", F.lit(False).alias("is_order")))
    docs = document_keys(users).withColumnRenamed("doc", "passenger_uid")

    def match(batch: DataFrame, batch_id: int) -> None:
        spark, filed = batch.sparkSession, f"{state_dir}/filed"
        io.store_batch(batch, filed, batch_id, ["is_order"])

        def rows(is_order: bool, first: int, last: int) -> DataFrame:
            columns = ["order_id", "user_id", "dt"] if is_order else ["order_id", "passenger_uid"]
            return io.read_batches(spark, filed, FILED_SCHEMA, first, last).where(F.col("is_order") == is_order).select(*columns)

        legs = (rows(True, batch_id, batch_id).join(rows(False, 0, batch_id), "order_id")
                .unionByName(rows(True, 0, batch_id - 1).join(rows(False, batch_id, batch_id), "order_id")))
        own = legs.join(docs, ["user_id", "passenger_uid"]).select("user_id", "order_id", "dt")
        io.store_batch(own, f"{state_dir}/own_legs", batch_id)

    return io.start(o.unionByName(s).writeStream.foreachBatch(match), state_dir, "own_legs", once)


def read_own_order_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    legs = io.read_batches(spark, f"{state_dir}/own_legs", OWN_LEG_SCHEMA)
    return (legs.groupBy("user_id", "order_id", "dt").agg(F.count(F.lit(1)).alias("travel_time"))
                .select("user_id", "order_id", "travel_time", "dt"))


# ------------------------------------------------------------ visit flags

PING_SCHEMA = "user_id string, city string, event_time timestamp_ntz, hour int, day date"
VISIT_SCHEMA = "user_id string, city string, event_time timestamp_ntz, hour int, day date, batch_id long"


def start_visit_days(pings: DataFrame, state_dir: str, ping_since: _dt.date, once: bool = True) -> StreamingQuery:
    """Per (user, hour of event_time): the hour's visits, stored anew whenever it gets a ping.

    Pings are stored by day as they arrive.  A batch reads back the days it
    touches and computes only the user-hours that it has pings of, so a late
    ping costs one user-hour.  No history is kept in the stream's state, and a
    repeated batch finds its pings and visits stored.  Visits stay rows, so an
    hour may hold any number of them.
    """
    kept = _kept(pings, ping_since).select("user_id", "city", "event_time", F.hour("event_time").alias("hour"),
                                           F.to_date("event_time").alias("day"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path, hour = batch.sparkSession, f"{state_dir}/pings", ["user_id", "day", "hour"]
        # Else every task that reads pings would write a file for every day.
        io.store_batch(batch.hint("rebalance", "day"), path, batch_id, ["day"])
        found = io.read_batches(spark, path, PING_SCHEMA, batch_id, batch_id)
        if batch_id > 0:
            touched = found.select(*hour).distinct()
            days = [r["day"] for r in found.select("day").distinct().collect()]
            earlier = io.read_batches(spark, path, PING_SCHEMA, last=batch_id - 1).where(F.col("day").isin(days))
            found = found.unionByName(earlier.join(touched, hour, "left_semi"))
        before = F.lag(F.struct("city")).over(Window.partitionBy(*hour).orderBy("event_time", F.col("city").asc_nulls_first()))
        visits = found.withColumn("_before", before).where(
            F.col("_before").isNull() | ~F.col("_before.city").eqNullSafe(F.col("city"))).drop("_before")
        io.store_batch(visits.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{state_dir}/visits", batch_id)

    return io.start(kept.writeStream.foreachBatch(write), state_dir, "visit_days", once)


def read_visits(spark: SparkSession, state_dir: str) -> DataFrame:
    """(user_id, city, event_time): the committed visits, linked across hours.

    Of each user-hour, the visits of its latest batch count.
    """
    latest = F.max("batch_id").over(Window.partitionBy("user_id", "day", "hour"))
    visits = io.read_batches(spark, f"{state_dir}/visits", VISIT_SCHEMA).withColumn("_latest", latest)
    visits = visits.where(F.col("batch_id") == F.col("_latest")).select("user_id", "city", "event_time", "day", "hour")
    return trips.collapse_repeats(visits, hours=("day", "hour"))


def read_visit_flags(spark: SparkSession, state_dir: str, tickets: DataFrame) -> DataFrame:
    """(user_id, city, event_time, flag): committed visits flagged against booked tickets."""
    heavy = heavy_values(io.read_batches(spark, f"{state_dir}/visits", VISIT_SCHEMA).select("user_id"), "user_id")
    return trips.flag_trip_pings(read_visits(spark, state_dir), tickets, heavy=heavy).select(
        "user_id", "city", "event_time", "flag")
