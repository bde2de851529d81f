"""Streaming pipelines equal their batch signals whatever the batching,
arrival order and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import re

from pyspark.sql import functions as F

from tagloom.operators import evidence as ev
from tagloom.operators import trips
from tagloom.plans import monitoring
from tagloom.streaming import io
from tagloom.streaming import pipelines as streams
from tests.helpers import spark_rows

SINCE = dt.date(2026, 1, 2)


def _pings(n=500, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(n):
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        late = rnd.random() < 0.2
        arrival = (t + dt.timedelta(days=rnd.randint(1, 3) if late else 0)).date()
        rows.append((rnd.choice(["u1", "u2", "NULL", "heavy", "heavy"]), rnd.choice(["北", "南", "", None]), t, arrival))
    return rows + rows[:30]  # repeated rows


PING_SCHEMA = "user_id string, city string, event_time timestamp_ntz, event_date date"


def _write_parts(spark, rows, schema, folder, parts, seed=1):
    """Write rows as `parts` parquet files in a shuffled arrival order."""
    rnd = random.Random(seed)
    rows = rows[:]
    rnd.shuffle(rows)
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_ping_and_active_day_streams_survive_restart(spark, scratch):
    rows = _pings()
    schema = spark.createDataFrame([], PING_SCHEMA).schema
    src = os.path.join(scratch, "pings")
    state = os.path.join(scratch, "state")
    _write_parts(spark, rows[:300], PING_SCHEMA, os.path.join(src, "a"), 4)
    for start in (streams.start_ping_evidence, streams.start_active_days):
        io.run_to_end(start(_stream(spark, src, schema), state, SINCE))
    # More files arrive, including late rows; the queries resume from their checkpoints.
    _write_parts(spark, rows[300:], PING_SCHEMA, os.path.join(src, "b"), 3, seed=2)
    for start in (streams.start_ping_evidence, streams.start_active_days):
        io.run_to_end(start(_stream(spark, src, schema), state, SINCE))
    batch = spark.createDataFrame(rows, PING_SCHEMA)
    cols = ["user_id", "city", "rate"]
    assert spark_rows(streams.read_ping_evidence(spark, state), cols) == \
        spark_rows(ev.ping_evidence(batch, SINCE), cols)
    assert spark_rows(streams.read_active_days(spark, state), cols) == \
        spark_rows(ev.active_day_evidence(batch, SINCE), cols)


def test_visit_stream_corrects_earlier_days_with_late_pings(spark, scratch, capsys):
    rows = _pings(seed=9)
    schema = spark.createDataFrame([], PING_SCHEMA).schema
    src = os.path.join(scratch, "pings")
    state = os.path.join(scratch, "state")
    _write_parts(spark, rows, PING_SCHEMA, src, 6, seed=4)
    io.run_to_end(streams.start_visit_days(_stream(spark, src, schema), state, SINCE))
    batch = ev.kept_pings(spark.createDataFrame(rows, PING_SCHEMA), SINCE).select("user_id", "city", "event_time")
    cols = ["user_id", "city", "event_time"]
    assert spark_rows(streams.read_visits(spark, state), cols) == spark_rows(trips.collapse_repeats(batch), cols)
    # Visits are dealt out by hour once, for their latest batch and their first city, and then by user.
    streams.read_visits(spark, state).explain()
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert {re.sub(r"#\d+", "", d) for d in dealt} == {"user_id, day, hour", "user_id"}


def test_a_batch_of_pings_stores_each_day_in_one_file(spark, scratch):
    src, state = os.path.join(scratch, "pings"), os.path.join(scratch, "state")
    spark.createDataFrame(_pings(seed=3), PING_SCHEMA).repartition(6).write.parquet(src)
    pings = io.stream_parquet(spark, src, spark.createDataFrame([], PING_SCHEMA).schema)
    io.run_to_end(streams.start_visit_days(pings, state, SINCE))
    files = glob.glob(os.path.join(state, "pings", "batch=*", "day=*", "*.parquet"))
    assert files and len({os.path.dirname(f) for f in files}) == len(files)


def test_log_stream_counts_and_alerts_once(spark, scratch):
    rows = [(i, f"f{i % 3}", "x error_msg y error_msg" if i % 7 == 0 else ("ERROR_MSG" if i % 5 == 0 else "ok"))
            for i in range(60)]
    schema_ddl = "line_id bigint, log_file string, value string"
    schema = spark.createDataFrame([], schema_ddl).schema
    src = os.path.join(scratch, "logs")
    state = os.path.join(scratch, "state")
    spark.conf.set("spark.tagloom.output.dir", os.path.join(scratch, "out"))
    _write_parts(spark, rows, schema_ddl, src, 5)
    io.run_to_end(streams.start_log_error_count(_stream(spark, src, schema), state))
    cols = ["log_file", "error_lines", "alert"]
    want = monitoring.log_error_count(spark.createDataFrame(rows, schema_ddl))
    assert spark_rows(streams.read_log_error_count(spark, state), cols) == spark_rows(want, cols)
    alerts = spark.read.json(os.path.join(scratch, "out", "alerts"), recursiveFileLookup=True)
    assert sorted(r["name"] for r in alerts.collect()) == ["f0", "f1", "f2"]


def test_own_order_stream_joins_whichever_side_arrives_first(spark, scratch):
    orders = [("o1", "u1", "5", dt.date(2026, 1, 1)), ("o2", "u1", "0", dt.date(2026, 1, 1)),
              ("o3", "u2", "52", dt.date(2026, 1, 2)), ("o4", "u9", "5", dt.date(2026, 1, 2))]
    segments = [("o1", "ID1", dt.date(2026, 1, 1)), ("o1", "ID1", dt.date(2026, 1, 1)), ("o1", "X", dt.date(2026, 1, 1)),
                ("o2", "ID1", dt.date(2026, 1, 1)), ("o3", "P2", dt.date(2026, 1, 3)), ("o4", "ID9", dt.date(2026, 1, 2)),
                ("o5", "ID1", dt.date(2026, 1, 2))]
    users = spark.createDataFrame([("u1", "ID1", None), ("u2", None, "P2")], "user_id string, id_card string, passport string")
    o_ddl = "order_id string, user_id string, status string, dt date"
    s_ddl = "order_id string, passenger_uid string, dt date"
    o_src, s_src = os.path.join(scratch, "o"), os.path.join(scratch, "s")
    state = os.path.join(scratch, "state")
    _write_parts(spark, segments, s_ddl, s_src, 3)
    _write_parts(spark, orders[:1], o_ddl, os.path.join(o_src, "a"), 1)
    o_schema = spark.createDataFrame([], o_ddl).schema
    s_schema = spark.createDataFrame([], s_ddl).schema

    def run():
        io.run_to_end(streams.start_own_order_counts(
            _stream(spark, o_src, o_schema), _stream(spark, s_src, s_schema), users, state, dt.date(2025, 12, 1)))
    run()
    _write_parts(spark, orders[1:], o_ddl, os.path.join(o_src, "b"), 2)
    run()
    got = sorted(tuple(r) for r in streams.read_own_order_counts(spark, state).collect())
    assert got == [("u1", "o1", 2, dt.date(2026, 1, 1)), ("u2", "o3", 1, dt.date(2026, 1, 2))]


def test_compacted_log_reads_the_same(spark, scratch):
    rows = _pings(seed=21)
    schema = spark.createDataFrame([], PING_SCHEMA).schema
    src = os.path.join(scratch, "pings")
    state = os.path.join(scratch, "state")
    log = f"{state}/ping_counts"
    cols = ["user_id", "city", "pings"]
    _write_parts(spark, rows[:250], PING_SCHEMA, os.path.join(src, "a"), 3)
    io.run_to_end(streams.start_ping_evidence(_stream(spark, src, schema), state, SINCE))
    first = io.compact_latest(spark, log, ["user_id", "city"], ["pings"], streams.PING_COUNT_SCHEMA)
    assert first is not None
    _write_parts(spark, rows[250:], PING_SCHEMA, os.path.join(src, "b"), 3, seed=8)
    io.run_to_end(streams.start_ping_evidence(_stream(spark, src, schema), state, SINCE))
    second = io.compact_latest(spark, log, ["user_id", "city"], ["pings"], streams.PING_COUNT_SCHEMA)
    assert second is not None and second > first
    batch = spark.createDataFrame(rows, PING_SCHEMA)
    rate_cols = ["user_id", "city", "rate"]
    assert spark_rows(streams.read_ping_evidence(spark, state), rate_cols) == \
        spark_rows(ev.ping_evidence(batch, SINCE), rate_cols)
    # Up to the second snapshot, reading through it equals reading the raw log.
    through = io.read_latest(spark, log, ["user_id", "city"], ["pings"], streams.PING_COUNT_SCHEMA,
                             before_batch=second + 1)
    raw = (spark.read.parquet(log).where(F.col("batch_id") <= second)
           .groupBy("user_id", "city").agg(F.max_by("pings", "batch_id").alias("pings")))
    assert spark_rows(through, cols) == spark_rows(raw, cols)
