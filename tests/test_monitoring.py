"""Freshness monitors against a brute-force reading of the rules."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from tagloom import jobs
from tagloom.plans import monitoring
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 12, 1, 6, 0, 0)


def _hours(newest, as_of):
    secs = (as_of - newest).total_seconds()
    return int(secs / 3600)


def test_data_freshness_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {r["rule_id"]: (r["newest"], r["age_hours"], r["status"]) for r in jobs.data_freshness(spark, folder).collect()}
    rules = pq.read_table(f"{folder}/freshness_rules.parquet").to_pylist()
    want = {}
    for r in rules:
        if not r["enabled"] or r["kind"] not in monitoring.DATA_RULE_KINDS:
            continue
        try:
            t = pq.read_table(f"{folder}/{r['table_name']}.parquet")
        except (FileNotFoundError, OSError):
            want[r["rule_id"]] = (None, None, "unreadable")
            continue
        if r["time_column"] not in t.column_names:
            want[r["rule_id"]] = (None, None, "unreadable")
            continue
        vals = [v for v in t.column(r["time_column"]).to_pylist() if v is not None]
        if not vals:
            want[r["rule_id"]] = (None, None, "empty")
            continue
        newest = max(v if isinstance(v, dt.datetime) else dt.datetime.combine(v, dt.time()) for v in vals)
        age = _hours(newest, AS_OF)
        want[r["rule_id"]] = (newest, age, "stale" if age >= r["stale_at_hours"] else "ok")
    assert got == want


def test_metadata_age_boundary(spark):
    rules = spark.createDataFrame([(1, "t1", "table_create", "create_time", 175, True),
                                   (2, "t2", "table_create", "create_time", 175, True),
                                   (3, "t3", "table_update", "update_time", 25, True),
                                   (4, "gone", "table_update", "update_time", 25, True),
                                   (5, "t1", "table_update", "update_time", 25, False)],
                                  "rule_id int, table_name string, kind string, time_column string, "
                                  "stale_at_hours int, enabled boolean")
    obs = dt.datetime(2026, 12, 1, 6, 0, 0)
    meta = spark.createDataFrame([("t1", obs - dt.timedelta(hours=175), None, obs),
                                  ("t2", obs - dt.timedelta(hours=174, minutes=59, seconds=59), None, obs),
                                  ("t3", obs, None, obs)],
                                 "table_name string, create_time timestamp_ntz, update_time timestamp_ntz, "
                                 "observed_at timestamp_ntz")
    got = {r["rule_id"]: (r["age_hours"], r["status"]) for r in monitoring.table_freshness(rules, meta).collect()}
    assert got == {1: (175, "stale"), 2: (174, "ok"), 3: (None, "empty"), 4: (None, "unreadable")}


def test_alert_report_lists_every_breach_once(spark):
    folder = data_dir("sf0.01")
    report = jobs.alert_report(spark, folder)
    rows = report.collect()
    bad_rules = {r["rule_id"] for r in jobs.data_freshness(spark, folder).collect() if r["status"] != "ok"}
    bad_rules |= {r["rule_id"] for r in jobs.table_freshness(spark, folder).collect() if r["status"] != "ok"}
    noisy_logs = {r["log_file"] for r in jobs.log_error_count(spark, folder).collect() if r["alert"]}
    assert {r["rule_id"] for r in rows if r["check_kind"] == "rule"} == bad_rules
    assert {r["name"] for r in rows if r["check_kind"] == "log"} == noisy_logs
    assert len(rows) == len(bad_rules) + len(noisy_logs)
    assert all(r["message"] for r in rows)


def test_newest_value_falls_back_to_a_full_scan_for_old_tables(spark):
    import contextlib
    import io
    rows = [(dt.datetime(2026, 1, 1, 5), dt.date(2026, 1, 1)), (None, None), (dt.datetime(2025, 6, 1), dt.date(2025, 6, 1))]
    df = spark.createDataFrame(rows, "t timestamp_ntz, d date")
    recent = dt.datetime(2026, 11, 24)
    assert monitoring.newest_value(df, "t", recent) == dt.datetime(2026, 1, 1, 5)
    assert monitoring.newest_value(df, "d", recent) == dt.date(2026, 1, 1)
    fresh = spark.createDataFrame(rows + [(dt.datetime(2026, 11, 30, 23), dt.date(2026, 11, 30))], "t timestamp_ntz, d date")
    assert monitoring.newest_value(fresh, "t", recent) == dt.datetime(2026, 11, 30, 23)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.read.parquet(data_dir("sf0.001") + "/geo_pings.parquet").where(
            "event_date >= DATE'2026-11-24'").explain(mode="formatted")
    assert "GreaterThanOrEqual(event_date,2026-11-24)" in out.getvalue()
