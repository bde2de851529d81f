"""The models on one- or two-user inputs built here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tagloom.config import UNKNOWN_CITY
from tagloom.operators import evidence as ev
from tagloom.operators import trips
from tagloom.plans import residence, travel
from tagloom.sinks.publish import row_count_ratio

DAY = dt.date(2026, 1, 10)
SINCE = dt.date(2026, 1, 1)

USERS = "user_id string, id_card string, passport string, phone_number string, phone_city string, born_city string"
ORDERS = "order_id string, user_id string, status string, contact_phone string, invoice_address string, dt date"
SEGMENTS = ("order_id string, passenger_uid string, dep_city string, arr_city string, "
            "dep_time timestamp_ntz, dt date")
PINGS = "user_id string, city string, event_time timestamp_ntz, event_date date"
PREFIXES = "prefix string, city string"


def tables(spark, users, orders, segments, pings, prefixes=(("1390000", "A"),)):
    return (spark.createDataFrame(users, USERS), spark.createDataFrame(orders, ORDERS),
            spark.createDataFrame(segments, SEGMENTS), spark.createDataFrame(pings, PINGS),
            spark.createDataFrame(list(prefixes), PREFIXES))


def _pings(user, cities, day=DAY):
    base = dt.datetime.combine(day, dt.time(8))
    return [(user, c, base + dt.timedelta(minutes=i), day) for i, c in enumerate(cities)]


def worked_example(spark, phone_number=None):
    users = [("u", "ID1", None, phone_number, None, "D")]
    orders = [("o1", "u", "5", "1390000123", None, DAY), ("o2", "u", "52", "1390000123", None, DAY)]
    t0 = dt.datetime.combine(DAY, dt.time(9))
    segments = [("o1", "ID1", "A", "C", t0, DAY), ("o2", "ID1", "B", "A", t0, DAY)]
    pings = _pings("u", ["A"] * 5 + ["B", "E", "F"])
    return tables(spark, users, orders, segments, pings)


def test_worked_example_under_travel_heavy_weights(spark):
    users, orders, segments, pings, prefixes = worked_example(spark)
    signals = residence.travel_heavy_signals(users, orders, segments, pings, prefixes, SINCE, SINCE)
    trace = {r["city"]: (round(r["total"], 9), r["rk"]) for r in residence.signal_trace(signals).collect()}
    assert trace == {"A": (0.525, 1), "B": (0.175, 2), "C": (0.15, 3), "D": (0.1, 4),
                     "E": (0.025, 5), "F": (0.025, 6)}


def test_worked_example_under_current_weights(spark):
    users, orders, segments, pings, prefixes = worked_example(spark, phone_number="1390000999")
    signals = residence.weekly_signals(users, orders, segments, pings, prefixes, SINCE, SINCE)
    scores = {r["city"]: round(r["score"], 9) for r in residence.current_ranking(signals).collect()}
    assert scores == {"A": 0.6375, "B": 0.125, "C": 0.0625, "E": 0.0625, "F": 0.0625, "D": 0.05}
    result = residence.resident_city(signals).collect()
    assert [(r["resident_city"], r["active_city"]) for r in result] == [("A", "A,B,C,E")]


def test_unknown_city_wins_only_without_other_evidence(spark):
    users, orders, segments, pings, prefixes = tables(spark, [("u", None, None, None, None, "")], [], [], [])
    signals = residence.weekly_signals(users, orders, segments, pings, prefixes, SINCE, SINCE)
    assert [(r["resident_city"], r["active_city"]) for r in residence.resident_city(signals).collect()] == \
        [(UNKNOWN_CITY, UNKNOWN_CITY)]
    users, orders, segments, pings, prefixes = tables(
        spark, [("u", None, None, None, None, "")], [], [], _pings("u", ["A"]))
    signals = residence.weekly_signals(users, orders, segments, pings, prefixes, SINCE, SINCE)
    assert [(r["resident_city"], r["active_city"]) for r in residence.resident_city(signals).collect()] == \
        [("A", f"A,{UNKNOWN_CITY}")]


def test_travel_shares_keep_or_drop_null_endpoints(spark):
    t0 = dt.datetime.combine(DAY, dt.time(9))
    users, orders, segments, _, _ = tables(
        spark, [("u", "ID1", None, None, None, None), ("v", "ID2", None, None, None, None)],
        [("o1", "u", "5", None, None, DAY), ("o2", "v", "5", None, None, DAY)],
        [("o1", "ID1", "A", None, t0, DAY), ("o2", "ID2", "A", "", t0, DAY)], [])
    own = residence.weekly_own_legs(users, orders, segments, SINCE)
    weekly = {(r["user_id"], r["city"]): r["rate"] for r in ev.travel_evidence(own).collect()}
    assert weekly == {("u", "A"): 0.125, ("u", None): 0.125, ("v", "A"): 0.125, ("v", ""): 0.125}
    legacy = {(r["user_id"], r["city"]): r["rate"] for r in ev.legacy_travel_evidence(own).collect()}
    assert legacy == {("u", "A"): 1.0, ("v", "A"): 0.5}


def test_ping_and_active_day_shares(spark):
    pings = spark.createDataFrame(_pings("u", ["A", "A", "A", ""]), PINGS)
    assert {r["city"]: r["rate"] for r in ev.ping_evidence(pings, SINCE).collect()} == {"A": 0.375, "": 0.125}
    assert {r["city"]: r["rate"] for r in ev.active_day_evidence(pings, SINCE).collect()} == {"A": 0.25}


def test_trip_flag_boundaries(spark):
    tickets = spark.createDataFrame([("u", dt.datetime(2026, 1, 10, 10), "A", "B")],
                                    "user_id string, dep_time timestamp_ntz, dep_city string, arr_city string")
    pings = spark.createDataFrame([
        ("u", "A", dt.datetime(2026, 1, 10, 10, 59, 59)), ("u", "A", dt.datetime(2026, 1, 10, 11)),
        ("u", "B", dt.datetime(2026, 1, 10, 10)), ("u", "B", dt.datetime(2026, 1, 10, 10, 0, 1))],
        "user_id string, city string, event_time timestamp_ntz")
    got = [r["flag"] for r in trips.flag_trip_pings(pings, tickets).orderBy("city", "event_time").collect()]
    assert got == [1, 0, 0, 1]


def test_collapse_and_off_trip_share(spark):
    base = dt.datetime(2026, 1, 10, 8)
    rows = [("1", c, base + dt.timedelta(hours=i)) for i, c in enumerate("AABA")] + [("2", "A", base)]
    pings = spark.createDataFrame(rows, "user_id string, city string, event_time timestamp_ntz")
    visits = trips.collapse_repeats(pings).orderBy("user_id", "event_time").collect()
    assert [(r["user_id"], r["city"]) for r in visits] == [("1", "A"), ("1", "B"), ("1", "A"), ("2", "A")]
    flagged = spark.createDataFrame([("1", "A", 0), ("1", "B", 1), ("1", "A", 0)], "user_id string, city string, flag int")
    got = {r["city"]: r["rate"] for r in trips.off_trip_evidence(flagged).collect()}
    assert got == {"A": pytest.approx(1 / 3)}


def test_invoice_addresses_credit_phone_city_then_travelled_cities(spark):
    t0 = dt.datetime.combine(DAY, dt.time(9))
    users, orders, segments, _, _ = tables(
        spark, [("u", "ID1", None, None, "A", None)],
        [("o1", "u", "5", None, "A省A市近大厦", DAY), ("o2", "u", "5", None, "B市某路", DAY)],
        [("o1", "ID1", "A", "B", t0, DAY), ("o2", "ID1", "B", "A", t0, DAY)], [])
    own = residence.legacy_own_legs(users, orders, segments)
    shares = ev.invoice_address_share(own)
    plain = {r["city"]: r["rate"] for r in ev.invoice_evidence(shares, users).collect()}
    assert plain == {"A": pytest.approx(0.6)}
    with_fallback = ev.invoice_evidence(shares, users, ev.legacy_travel_evidence(own)).collect()
    assert {r["city"]: r["rate"] for r in with_fallback} == {"A": pytest.approx(0.6), "B": pytest.approx(0.6)}


def test_own_legs_match_either_document_once(spark):
    t0 = dt.datetime.combine(DAY, dt.time(9))
    users, orders, segments, _, _ = tables(
        spark, [("u", "X1", "X1", None, None, None), ("v", None, None, None, None, None)],
        [("o1", "u", "5", None, None, DAY), ("o2", "v", "5", None, None, DAY), ("o3", "u", "0", None, None, DAY)],
        [("o1", "X1", "A", "B", t0, DAY), ("o1", "Y", "A", "B", t0, DAY), ("o2", None, "A", "B", t0, DAY),
         ("o3", "X1", "A", "B", t0, DAY), ("o1", "X1", "A", "B", t0, DAY + dt.timedelta(days=1))], [])
    same_day = residence.weekly_own_legs(users, orders, segments, SINCE).collect()
    assert [(r["order_id"], r["passenger_uid"]) for r in same_day] == [("o1", "X1")]
    any_day = residence.legacy_own_legs(users, orders, segments).count()
    assert any_day == 2


@pytest.mark.parametrize("legs,tier", [(4, "低频"), (5, "普通"), (14, "普通"), (15, "高频"), (24, "高频"), (25, "超高频")])
def test_travel_tiers(spark, legs, tier):
    counts = spark.createDataFrame([("u", "o", legs, dt.date(2026, 6, 1))],
                                   "user_id string, order_id string, travel_time bigint, dt date")
    got = travel.travel_frequency(counts, dt.date(2026, 12, 1), 12).collect()
    assert [(r["user_id"], r["travel_type"]) for r in got] == [("u", tier)]


def test_publish_ratio_guard():
    assert row_count_ratio(100, 10) == 0.1 and not row_count_ratio(100, 10) > 0.1
    assert row_count_ratio(100, 11) > 0.1
    assert row_count_ratio(0, 0) == 1.0
    assert not row_count_ratio(100, 25) > 0.25


def test_resident_changes_between_periods(spark):
    snaps = spark.createDataFrame(
        [("a", "A", "202611"), ("a", "A", "202612"), ("b", "A", "202611"), ("b", "B", "202612"),
         ("c", None, "202611"), ("c", None, "202612"), ("d", "D", "202612"), ("e", "E", "202611")],
        "user_id string, resident_city string, period string")
    got = {r["user_id"]: (r["previous_city"], r["current_city"], r["changed"])
           for r in residence.resident_changes(snaps, "202612", "202611").collect()}
    assert got == {"a": ("A", "A", False), "b": ("A", "B", True), "c": (None, None, False),
                   "d": (None, "D", True), "e": ("E", None, True)}


def test_a_city_stored_as_unknown_scores_nothing(spark):
    signal = spark.createDataFrame([("u", "未知", 0.4), ("u", "京", 0.1), ("u", None, 0.3)], "user_id string, city string, rate double")
    scores = {r.city: r.score for r in residence.fuse_evidence([signal], "未知").collect()}
    assert scores == {"未知": 0.0, "京": 0.1}
