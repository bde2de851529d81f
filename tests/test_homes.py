"""Stored homes, past weekly runs, feed gaps and the completed prefix lookup, on small rows."""

from __future__ import annotations

import datetime as dt

from tagloom.operators import evidence
from tagloom.plans import homes, monitoring, residence

D = dt.date
SNAPSHOTS = "user_id string, period string, active_city string, resident_city string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_legs_count_under_the_home_of_their_month(spark):
    stored = spark.createDataFrame([("a", "202602", None, "X"), ("a", "202604", None, None), ("a", "202606", None, "Y"), ("b", "202609", None, "X")], SNAPSHOTS)
    legs = [("a", "P", D(2026, 1, 9)), ("a", "P", D(2026, 3, 31)), ("a", "P", D(2026, 4, 1)), ("a", "X", D(2026, 3, 1)), ("a", "X", D(2026, 7, 1)),
            ("a", "", D(2026, 7, 1)), ("a", None, D(2026, 7, 1)), ("b", "P", D(2026, 1, 1)), ("c", "P", D(2026, 1, 1))]
    own = spark.createDataFrame(legs, "user_id string, arr_city string, dt date")
    want = [("X", "P", 2, 3), ("Y", "X", 1, 1), (None, "P", 2, 2)]
    assert rows(homes.destinations_by_home(own, stored)) == sorted(want, key=str)
    later = stored.union(spark.createDataFrame([("a", "202612", None, "Z")], SNAPSHOTS))
    assert rows(homes.destinations_by_home(own, later)) == sorted(want, key=str)
    assert homes.destinations_by_home(own.limit(0), stored).count() == 0


def test_accuracy_looks_at_the_month_after_the_period(spark):
    stored = spark.createDataFrame([("a", "202612", "X,Y", "X"), ("b", "202612", "XY", "X"), ("a", "202613", "X", "X"), ("a", "soon", None, None)], SNAPSHOTS)
    pings = [("a", "X", dt.datetime(2027, 1, 1)), ("a", "X", dt.datetime(2027, 1, 1, 9)), ("a", "Y", dt.datetime(2027, 1, 31, 23)), ("a", "Z", dt.datetime(2027, 1, 2)),
             ("a", "X", dt.datetime(2026, 12, 31)), ("a", "X", dt.datetime(2027, 2, 1)), ("a", "", dt.datetime(2027, 1, 5)), ("b", None, dt.datetime(2027, 1, 5)), ("NULL", "X", dt.datetime(2027, 1, 5))]
    found = homes.resident_accuracy(stored, spark.createDataFrame(pings, "user_id string, city string, event_time timestamp_ntz"))
    assert rows(found) == [("202612", "X", 2, 1, 3, 1, 2), ("202613", "X", 1, 0, 0, 0, 0), ("soon", None, 1, 0, 0, 0, 0)]


def test_a_past_run_sees_only_its_own_year(spark):
    users = spark.createDataFrame([("a", "c", None, "1234567", "Home"), ("b", None, None, None, None)],
                                  "user_id string, id_card string, passport string, phone_number string, born_city string")
    orders = [("o1", "a", "5", None, None, D(2025, 3, 1)), ("o2", "a", "5", None, None, D(2026, 3, 1))]
    orders = spark.createDataFrame(orders, "order_id string, user_id string, status string, contact_phone string, invoice_address string, dt date")
    legs = spark.createDataFrame([("o1", "c", "P", "P", D(2025, 3, 1)), ("o2", "c", "Q", "Q", D(2026, 3, 1))],
                                 "order_id string, passenger_uid string, dep_city string, arr_city string, dt date")
    pings = spark.createDataFrame([("guest", "R", D(2026, 2, 28))], "user_id string, city string, event_date date")
    prefixes = spark.createDataFrame([("1234567", "T")], "prefix string, city string")
    found = homes.resident_backfill(users, orders, legs, pings, prefixes, D(2026, 2, 1), D(2026, 4, 1))
    assert rows(found.select("user_id", "period", "active_city")) == [
        ("a", "202602", "P,T,Home"), ("a", "202603", "P,T,Home"), ("a", "202604", "Q,T,Home"), ("b", "202602", "未知"), ("b", "202603", "未知"),
        ("b", "202604", "未知"), ("guest", "202603", "R"), ("guest", "202604", "R")]
    # A period does not depend on the others that run with it, and equals the weekly model over its year.
    alone = homes.resident_backfill(users, orders, legs, pings, prefixes, D(2026, 4, 1), D(2026, 4, 1))
    assert rows(alone) == rows(found.where("period = '202604'"))
    weekly = residence.resident_city(residence.weekly_signals(users, orders, legs, pings, prefixes, D(2025, 4, 1), D(2025, 4, 1)))
    assert rows(alone.drop("period")) == rows(weekly)


def test_past_runs_share_every_shuffle(spark, capsys):
    users = spark.createDataFrame([("u", "a", "b", "1380000", "x")], "user_id string, id_card string, passport string, phone_number string, born_city string")
    orders = spark.createDataFrame([], "order_id string, user_id string, status string, contact_phone string, invoice_address string, dt date")
    legs = spark.createDataFrame([], "order_id string, passenger_uid string, dep_city string, arr_city string, dt date")
    pings = spark.createDataFrame([], "user_id string, city string, event_date date")
    prefixes = spark.createDataFrame([], "prefix string, city string")
    homes.resident_backfill(users, orders, legs, pings, prefixes, D(2026, 2, 1), D(2026, 4, 1)).explain()
    above = capsys.readouterr().out.split("Exchange")[0]
    # Rows are multiplied by run only above the last shuffle.
    assert "202604" in above
    # A task holds one list of cities a user there, not one for each run; it is gathered in two steps.
    assert above.count("collect_list(") == 2


def test_past_runs_with_blank_cities_and_repeated_prefixes(spark):
    users = spark.createDataFrame([("a", None, None, "1234567", None), ("a", None, None, "1234567", ""), ("b", None, None, "7654321", "B")],
                                  "user_id string, id_card string, passport string, phone_number string, born_city string")
    orders = spark.createDataFrame([], "order_id string, user_id string, status string, contact_phone string, invoice_address string, dt date")
    legs = spark.createDataFrame([], "order_id string, passenger_uid string, dep_city string, arr_city string, dt date")
    pings = spark.createDataFrame([("b", c, D(2026, m, 1)) for c, m in [(None, 1), ("", 1), ("P", 1), ("Q", 2), ("Q", 2), ("P", 3), (None, 3)]] + [(None, "P", D(2026, 1, 1))],
                                  "user_id string, city string, event_date date")
    prefixes = spark.createDataFrame([("1234567", "T"), ("1234567", "T"), ("1234567", None)], "prefix string, city string")
    found = homes.resident_backfill(users, orders, legs, pings, prefixes, D(2026, 2, 1), D(2026, 4, 1))
    assert rows(found.select("user_id", "period", "active_city")) == [
        ("a", "202602", "T,未知"), ("a", "202603", "T,未知"), ("a", "202604", "T,未知"),
        ("b", "202602", "P,B,未知"), ("b", "202603", "Q,P,B,未知"), ("b", "202604", "P,Q,B,未知")]


def test_days_without_rows_and_thin_days(spark):
    days = [D(2026, 1, 1)] * 30 + [D(2026, 1, 2)] + [D(2026, 1, 4)] * 9 + [D(2025, 12, 31), D(2026, 1, 5), None]
    feeds = {"full": spark.createDataFrame([(d,) for d in days], "dt date"), "empty": spark.createDataFrame([], "dt date")}
    found = rows(monitoring.feed_day_gaps(feeds, D(2026, 1, 1), D(2026, 1, 5)))
    assert found == [("empty", D(2026, 1, d), 0, 0.0, "missing") for d in range(1, 5)] + [
        ("full", D(2026, 1, d), n, 10.0, s) for d, n, s in [(1, 30, "ok"), (2, 1, "thin"), (3, 0, "missing"), (4, 9, "ok")]]


def test_profiles_fill_only_the_gaps_of_the_prefix_lookup(spark):
    users = [("1000000999", "B"), ("1000000", " A "), ("2000000", "B"), ("2000000", "B"), ("2000000", "A"), ("3000000", "NULL"), ("400000", "A"), ("x500000", "A"), (None, "A"), ("5000000", None)]
    stored = [("1000000", ""), ("2000000", "Z"), ("3000000", None), ("9", "NULL")]
    found = evidence.completed_prefixes(spark.createDataFrame(users, "phone_number string, phone_city string"), spark.createDataFrame(stored, "prefix string, city string"))
    assert rows(found) == [("1000000", "A", "", "A", 1, 2), ("2000000", "Z", "Z", "B", 2, 3), ("3000000", None, None, None, 0, 0), ("9", None, "NULL", None, 0, 0)]
