"""Sketch-based estimates against exact answers, within their stated tolerances."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.config import RunDates
from tagloom.plans import sketches
from tests.conftest import data_dir


def test_users_per_city_within_tolerance(spark):
    folder = data_dir("sf0.01")
    est = {r["city"]: r["users_est"] for r in jobs.approx_users_per_city(spark, folder).collect()}
    pings = spark.read.parquet(f"{folder}/geo_pings.parquet").where(
        (F.col("event_date") >= dt.date(2025, 12, 1)) & (F.col("user_id") != "NULL"))
    exact = {r["city"]: r["n"] for r in pings.groupBy("city").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n + 1, city


def test_quantiles_within_rank_tolerance(spark):
    rnd = random.Random(2)
    values = [int(rnd.expovariate(0.2)) for _ in range(5000)] + [0] * 500
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = {r["q"]: r["value"] for r in sketches.count_quantiles(df, "n").collect()}
    total = len(values)
    for q, v in got.items():
        assert sum(x < v for x in values) <= (q + 0.01) * total
        assert sum(x <= v for x in values) >= (q - 0.01) * total


def test_top_items_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r["city"]: r["pings_est"] for r in jobs.approx_top_ping_cities(spark, folder).collect()}
    pings = spark.read.parquet(f"{folder}/geo_pings.parquet").where(
        (F.col("event_date") >= dt.date(2025, 12, 1)) & (F.col("user_id") != "NULL"))
    n = pings.count()
    exact = {r["city"]: r["count"] for r in pings.where(F.col("city").isNotNull() & (F.col("city") != ""))
             .groupBy("city").count().collect()}
    assert len(got) == min(20, len(exact))
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for city, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert city in got


def test_incremental_day_sketches_equal_full_sketches(spark):
    base = dt.date(2026, 1, 1)
    rows = [(f"u{i % 37}", ["北", "南", ""][i % 3], base + dt.timedelta(days=i % 9)) for i in range(900)]
    pings = spark.createDataFrame(rows, "user_id string, city string, event_date date")
    today = base + dt.timedelta(days=5)
    first = sketches.closed_day_sketches(pings, None, today)
    later = today + dt.timedelta(days=2)
    stored = (first.unionByName(sketches.closed_day_sketches(pings, first, later))
              .unionByName(sketches.open_day_sketches(pings, later)))
    got = {r["city"]: r["users_est"] for r in sketches.users_per_city(stored).collect()}
    want = {r["city"]: r["users_est"] for r in sketches.users_per_city(sketches.daily_user_sketches(pings)).collect()}
    assert got == want
    assert stored.count() == sketches.daily_user_sketches(pings).count()


def test_daily_run_counts_rows_that_arrive_later_on_the_open_day(spark, tmp_path):
    today = dt.date(2026, 1, 5)
    folder = str(tmp_path)

    def arrive(n):
        rows = [(f"{i}", "北", today - dt.timedelta(days=i % 3), dt.datetime(2026, 1, 4)) for i in range(n)]
        spark.createDataFrame([*rows, ("9999", "北", today + dt.timedelta(days=400), dt.datetime(2026, 1, 4))],
                              "user_id string, city string, event_date date, event_time timestamp_ntz").write.mode("append").parquet(f"{folder}/geo_pings.parquet")

    arrive(3)
    jobs.update_city_user_sketches(spark, folder, "sketches_of_open_days", RunDates(as_of=today)).count()
    rows = [(f"late{i}", "北", today, dt.datetime(2026, 1, 5)) for i in range(50)]
    spark.createDataFrame(rows, "user_id string, city string, event_date date, event_time timestamp_ntz").write.mode("append").parquet(f"{folder}/geo_pings.parquet")
    for run_date in (today, today + dt.timedelta(days=1)):
        stored = jobs.update_city_user_sketches(spark, folder, "sketches_of_open_days", RunDates(as_of=run_date))
        assert round(sketches.users_per_city(stored).first()["users_est"]) == 54
