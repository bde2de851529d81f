"""Past periods, why legs count, fitted weights, and heavy users spread over tasks."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tagloom.operators.relational import heavy_values, spread_left_join
from tagloom.plans import residence, travel, weight_fit
from tagloom.sinks import tables

D = dt.date
USERS = "user_id string, id_card string, passport string, phone_city string"
ORDERS = "order_id string, user_id string, status string, contact_phone string, invoice_address string, dt date"
SEGMENTS = "order_id string, passenger_uid string, dt date"


def test_each_reason_of_the_ownership_audit(spark):
    users = spark.createDataFrame([("u", "12X", "", None), ("v", None, "P", None)], USERS)
    orders = spark.createDataFrame([(o, u, s, None, None, D(2026, 1, 31)) for o, u, s in [
        ("a", "u", "5"), ("b", "u", " 5"), ("c", "gone", "5"), ("d", "v", "75"), ("e", "v", None)]], ORDERS)
    day = D(2026, 1, 31)
    rows = [("x", "12X", day, "no_order"), ("b", "12X", day, "not_ticketed"), ("e", "P", day, "not_ticketed"), ("c", "12X", day, "no_user"),
            ("a", "12X", day, "own"), ("a", "12X", day, "own"), ("a", "", day, "own"), ("a", "12X", D(2026, 2, 1), "other_day"),
            ("a", " 12x ", day, "near_match"), ("d", "p", day, "near_match"), ("a", "99", day, "other_passenger"), ("d", None, day, "other_passenger")]
    found = travel.ownership_audit(users, orders, spark.createDataFrame([r[:3] for r in rows], SEGMENTS)).collect()
    assert {(r.month, r.reason): r.segments for r in found} == Counter((d.replace(day=1), why) for _, _, d, why in rows)


def test_backfilled_tiers_equal_single_runs(spark):
    rng = random.Random(5)
    users = spark.createDataFrame([(f"u{k}", f"c{k}", f"p{k}", None) for k in range(6)], USERS)
    day = lambda: D(2021, 1, 1) + dt.timedelta(days=rng.randrange(1800))
    orders = [(f"o{k}", f"u{k % 6}", rng.choice(["5", "0"]), None, None, day()) for k in range(400)]
    segments = [(o[0], rng.choice("cp") + o[1][1:], rng.choice([o[5], o[5] + dt.timedelta(days=40), day()])) for o in orders for _ in range(2)]
    found = {(r.user_id, r.period): r.segments for r in travel.tier_backfill(
        users, spark.createDataFrame(orders, ORDERS), spark.createDataFrame(segments, SEGMENTS), D(2024, 1, 1), D(2025, 6, 1)).collect()}
    want, filed = Counter(), {o[0]: o for o in orders}
    for y, m in [(2024, m) for m in range(1, 13)] + [(2025, m) for m in range(1, 7)]:
        for o, _, d in segments:
            if filed[o][2] == "5" and D(y - 1, m, 1) <= filed[o][5] < D(y, m, 1) and D(y - 3, m, 1) <= d < D(y, m, 1):
                want[filed[o][1], f"{y}{m:02}"] += 1
    assert found == want


def test_stored_periods_replace_only_themselves(spark):
    def store(rows, periods):
        return tables.write_snapshots(spark.createDataFrame(rows, "user_id string, period string, n int"), "test_period_snapshots", periods)

    assert store([("a", "202601", 1), ("a", "202602", 1), ("a", "202603", 1)], ["202601", "202602", "202603"]).count() == 3
    assert store([("b", "202602", 2)], ["202602", "202603"]).columns == ["user_id", "period", "n"]
    assert sorted((r.user_id, r.period, r.n) for r in spark.table("test_period_snapshots").collect()) == [("a", "202601", 1), ("b", "202602", 2)]


def test_history_of_moves_gaps_and_unknown_cities(spark):
    rows = [("a", "1", "X"), ("a", "2", "Y"), ("a", "5", "X"), ("b", "1", None), ("b", "3", None), ("b", "4", ""), ("c", "9", "未知")]
    found = residence.city_history(spark.createDataFrame(rows[::-1], "user_id string, period string, resident_city string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == [
        ("a", "X", "1", "1", 1, False), ("a", "Y", "2", "2", 1, False), ("a", "X", "5", "5", 1, True),
        ("b", None, "1", "3", 2, False), ("b", "", "4", "4", 1, True), ("c", "未知", "9", "9", 1, True)]


def test_no_weights_beat_the_fitted_ones(spark):
    rng = random.Random(2)
    cities = ["A", "B", "C", "", None]
    labels = {f"u{k}": rng.choice(["A", "B", "C", "D", "NULL", None]) for k in range(300)}
    rates = {s: [(u, c, rng.choice([0.0, 0.25, 0.5, 1.0])) for u in labels for c in rng.sample(cities, n)] for s, n in zip(weight_fit.SIGNALS, (3, 2, 1), strict=True)}
    for u, label in labels.items():  # travel tells the city most often
        if label and rng.random() < 0.5:
            rates["travel"] = [r for r in rates["travel"] if r[:2] != (u, label)] + [(u, label, 0.9)]
    users = spark.createDataFrame([(u, None, None, c) for u, c in labels.items()], USERS)
    found = weight_fit.fit_weights(users, {s: spark.createDataFrame(r, "user_id string, city string, rate double") for s, r in rates.items()}).collect()

    shares = {(s, u, c): x for s, r in rates.items() for u, c, x in r}

    def agreement(weights):
        hits = 0
        for u, label in labels.items():
            options = [(-round(sum(w * shares.get((s, u, c), 0) for s, w in zip(weight_fit.SIGNALS, weights, strict=True)), 9), c)
                       for c in "ABCD" if any((s, u, c) in shares for s in weight_fit.SIGNALS)]
            hits += bool(options) and min(options)[1] == label
        return hits / sum(x not in (None, "NULL") for x in labels.values())

    weights = [r.weight for r in found]
    assert abs(sum(weights) - 1) < 1e-9 and {round(r.agreement, 9) for r in found} == {round(agreement(weights), 9)}
    assert {round(r.baseline, 9) for r in found} == {round(agreement((0.25, 0.5, 0.05)), 9)}
    grid = [(a / 10, b / 10, (10 - a - b) / 10) for a, b in itertools.product(range(11), repeat=2) if a + b <= 10]
    assert max(map(agreement, grid)) <= found[0].agreement + 1e-9
    empty = weight_fit.fit_weights(users.where("phone_city = 'none'"), {s: spark.createDataFrame([], "user_id string, city string, rate double") for s in rates})
    assert [r.agreement for r in empty.collect()] == [0, 0, 0]


def test_a_heavy_user_fills_several_tasks(spark):
    pings = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("u"), F.col("id"))).alias("user_id"), F.col("id").alias("event_time"))
    bounds = spark.createDataFrame([("hot", 1), ("u1", 2), ("unseen", 3)], "user_id string, x int")
    heavy = heavy_values(pings, "user_id")
    assert heavy == ["hot"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_left_join(pings, bounds, ["user_id"], "user_id", heavy, by="event_time")
        tasks = joined.where("user_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 8 and joined.count() == 20_000
        assert {(r.user_id, r.x) for r in joined.where("x IS NOT NULL").distinct().collect() if r.user_id != "hot"} == {("u1", 2)}
        assert joined.where("user_id = 'hot' AND x = 1").count() == 10_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_weights_are_tried_on_whole_batches_of_users():
    def city(name, *shares):
        return {"city": name, **dict(zip(weight_fit.SIGNALS, shares, strict=True))}

    users = pa.RecordBatch.from_pylist([
        {"phone_city": "A", "cities": [city("A", 0.5, 0.0, 0.0), city("B", 0.5, 1.0, 0.0)]},
        {"phone_city": "B", "cities": [city("B", 0.0, 0.0, 1.0)]}, {"phone_city": "C", "cities": [city("A", 1.0, 1.0, 1.0)]}])
    found, = weight_fit._count_hits([(1, 0, 0), (0, 1, 0)])(iter([users]))
    assert found.column("hits").to_pylist() == [2, 1]  # a tie goes to the first city
