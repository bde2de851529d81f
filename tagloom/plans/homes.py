"""Reports on stored resident cities, and the weekly model for past dates.

resident_backfill       the cities that runs on past month starts would have stored.
destinations_by_home    where people fly, by the home they had when they booked.
resident_accuracy       how often users are seen in their stored city the month after.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import CURRENT_WEIGHTS, UNKNOWN_CITY, Weights, months_before
from tagloom.functions.columns import phone_prefix
from tagloom.operators import evidence as ev
from tagloom.operators.relational import label_unknown
from tagloom.plans import residence
from tagloom.plans.residence_sql import OWN_SEGMENTS_SQL, RESIDENT_CITY_WEEKLY_SQL
from tagloom.plans.travel import month_starts

MONTHS_READ = 12


def _monthly(rows: DataFrame, day: str, item: str) -> DataFrame:
    """(user_id, item, month, n): rows per item and month."""
    return rows.groupBy("user_id", item, F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def resident_backfill(users: DataFrame, orders: DataFrame, segments: DataFrame, pings: DataFrame, prefixes: DataFrame,
                      first: _dt.date, last: _dt.date, weights: Weights = CURRENT_WEIGHTS, keep=None) -> DataFrame:
    """(user_id, period, active_city, resident_city) of the runs on each month start from `first` to `last`.

    A run reads the 12 months before it.  The tables are read once for all
    runs.  Votes are counted by month and brought together by user once, not
    once a run.
    `keep` stores the own legs, which two signals read.
    """
    since, until = months_before(first, MONTHS_READ), F.lit(last)
    own = residence.weekly_own_legs(users, orders.where(F.col("dt") < until), segments, since)
    own = own.select("user_id", "contact_phone", "dep_city", "arr_city", "dt")
    own = keep(own) if keep is not None else own

    def votes(signal: str, counts: DataFrame, cities) -> DataFrame:
        return counts.select("user_id", F.lit(signal).alias("signal"), cities.alias("cities"), "month", "n")

    every_run = F.lit(None).cast("date").alias("month")
    profile = users.select("user_id", phone_prefix("phone_number").alias("prefix"), every_run, F.lit(1).cast("long").alias("n"))
    contacts = _monthly(own.select("user_id", phone_prefix("contact_phone").alias("prefix"), "dt"), "dt", "prefix")
    # A phone without a known city has no cities, but counts in the user's total.
    known = prefixes.groupBy("prefix").agg(F.collect_list(F.struct("city")).alias("cities"))
    ends = own.select("user_id", F.explode(F.array("dep_city", "arr_city")).alias("city"), "dt")
    seen = ev.kept_pings(pings, since).where(F.col("event_date") < until)
    born = users.select("user_id", F.col("born_city").alias("city"), every_run, F.lit(1).cast("long").alias("n"))
    one = F.array(F.struct("city"))
    cast = (votes("phone", profile.unionByName(contacts).join(known, "prefix", "left"), F.col("cities"))
            .unionAll(votes("travel", _monthly(ends, "dt", "city"), one))
            .unionAll(votes("ping", _monthly(seen, "event_date", "city"), one))
            .unionAll(votes("birth", born, one))).repartition("user_id")

    # A column per run keeps one row per user and city until the cities are chosen.
    days = month_starts(first, last)
    runs = [f"run{k}" for k in range(len(days))]

    def read_by(day: _dt.date):
        return F.col("month").isNull() | F.col("month").between(months_before(day, MONTHS_READ), months_before(day, 1))

    counted = cast.groupBy("user_id", "signal", "cities").agg(*[F.sum(F.when(read_by(d), F.col("n"))).alias(r) for r, d in zip(runs, days, strict=True)])
    weight = F.element_at(F.create_map(*[F.lit(x) for s in residence.SIGNAL_ORDER for x in (s, float(getattr(weights, s)))]), F.col("signal"))
    votes_cast = Window.partitionBy("user_id", "signal")
    rated = counted.select("user_id", "cities", *[
        (weight * F.when(F.col("signal") == "birth", F.col(r)).otherwise(F.col(r) / F.sum(r).over(votes_cast))).alias(r) for r in runs])
    placed = rated.select("user_id", F.explode("cities").alias("x"), *runs).withColumn("city", label_unknown(F.col("x.city"), UNKNOWN_CITY))
    scores = placed.groupBy("user_id", "city").agg(*[
        F.sum(F.when(F.col("city") == UNKNOWN_CITY, F.col(r) * 0).otherwise(F.col(r))).alias(r) for r in runs])
    less = scores.select("user_id", "city", *[(-F.round(r, 9)).alias(r) for r in runs])
    listed = less.groupBy("user_id").agg(F.collect_list(F.struct("city", *runs)).alias("scores"))  # one list for all runs, a row per city at most

    def best(run: str, k: int = 4):
        scored = F.filter("scores", lambda x: x[run].isNotNull())
        return F.slice(F.array_sort(F.transform(scored, lambda x: F.struct(x[run].alias("less"), x["city"].alias("city")))), 1, k)["city"]

    found = listed.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(d.strftime("%Y%m")).alias("period"), best(r).alias("cities")) for r, d in zip(runs, days, strict=True)])).alias("x"))
    return found.where(F.size("x.cities") > 0).select(
        "user_id", "x.period", F.array_join("x.cities", ",").alias("active_city"), F.col("x.cities")[0].alias("resident_city"))


def destinations_by_home(own: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(home_city, destination, travellers, legs) of own legs by the booker's home in the month of the leg.

    The home is that of the user's latest stored period up to the month, or of
    the first one if all are later; a user without any has a NULL home.  Legs to
    nowhere ('' or NULL) and to the home itself don't count.
    """
    legs = own.groupBy("user_id", F.date_format("dt", "yyyyMM").alias("time"), F.col("arr_city").alias("destination")).agg(F.count(F.lit(1)).alias("legs"))
    homes = snapshots.select("user_id", F.col("period").alias("time"), F.struct("resident_city").alias("home"))
    # Legs and homes on one timeline need no join of every leg with every period.
    line = legs.withColumn("home", F.lit(None).cast(homes.schema["home"].dataType)).unionByName(homes, allowMissingColumns=True)
    user = Window.partitionBy("user_id").orderBy("time", F.col("home").isNull())
    latest = F.last("home", ignorenulls=True).over(user)
    earliest = F.first("home", ignorenulls=True).over(user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = line.withColumn("home_city", F.coalesce(latest, earliest)["resident_city"]).where(
        F.col("legs").isNotNull() & (F.col("destination") != "") & ~F.coalesce(F.col("destination") == F.col("home_city"), F.lit(False)))
    return (placed.groupBy("home_city", "destination", "user_id").agg(F.sum("legs").alias("legs"))
            .groupBy("home_city", "destination").agg(F.count(F.lit(1)).alias("travellers"), F.sum("legs").alias("legs")))


def resident_accuracy(snapshots: DataFrame, pings: DataFrame) -> DataFrame:
    """(period, resident_city, users, seen_users, city_days, resident_days, active_days).

    Each stored row is held against the days on which its user was seen in a
    city during the next calendar month, however late the pings arrived.  A
    period that is no month has no next one.
    """
    seen = pings.where((F.col("user_id") != "NULL") & (F.col("city") != "")).select("user_id", "city", F.to_date("event_time").alias("day")).distinct()
    months = (seen.groupBy("user_id", (F.year("day") * 12 + F.month("day")).alias("month"), "city").agg(F.count(F.lit(1)).alias("days"))
              .groupBy("user_id", "month").agg(F.collect_list(F.struct("city", "days")).alias("seen")))  # a row per city at most
    following = F.when(F.col("period").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"),
                       F.substring("period", 1, 4).try_cast("int") * 12 + F.substring("period", 5, 2).try_cast("int") + 1)
    rows = snapshots.withColumn("month", following).join(months, ["user_id", "month"], "left")

    def days(wanted) -> F.Column:
        chosen = F.filter("seen", lambda s: F.coalesce(wanted(s["city"]), F.lit(False)))
        return F.coalesce(F.sum(F.aggregate(chosen, F.lit(0).cast("long"), lambda n, s: n + s["days"])), F.lit(0))

    return rows.groupBy("period", "resident_city").agg(
        F.count(F.lit(1)).alias("users"), F.count("seen").alias("seen_users"), days(lambda c: F.lit(True)).alias("city_days"),
        days(lambda c: c == F.col("resident_city")).alias("resident_days"),
        days(lambda c: F.array_contains(F.split("active_city", ",", -1), c)).alias("active_days"))


# Reference SQL (DuckDB dialect) over the input tables, for tests.
def _run_sql(month: int) -> str:
    """The weekly statement for the run on the first day of a month of 2026."""
    day = f"DATE '2026-{month:02}-01'"
    weekly = (RESIDENT_CITY_WEEKLY_SQL.replace("DATE '2025-12-01'", f"CAST({day} - INTERVAL 12 MONTH AS DATE)")
              .replace("FROM air_orders o", f"FROM (SELECT * FROM air_orders WHERE dt < {day}) o")
              .replace("FROM geo_pings", f"FROM (SELECT * FROM geo_pings WHERE event_date < {day})"))
    return f"SELECT user_id, '2026{month:02}' AS period, active_city, resident_city FROM ({weekly})"


RESIDENT_BACKFILL_SQL = " UNION ALL ".join(_run_sql(month) for month in range(1, 13))

DESTINATIONS_BY_HOME_SQL = f"""
WITH s AS (
  SELECT user_id, resident_city, CASE WHEN row_number() OVER w = 1 THEN '' ELSE period END AS since, lead(period) OVER w AS until
  FROM resident_city_snapshots WINDOW w AS (PARTITION BY user_id ORDER BY period))
SELECT s.resident_city AS home_city, o.arr_city AS destination, count(DISTINCT o.user_id) AS travellers, count(*) AS legs
FROM ({OWN_SEGMENTS_SQL}) o
LEFT JOIN s ON s.user_id = o.user_id AND strftime(o.dt, '%Y%m') >= s.since AND (s.until IS NULL OR strftime(o.dt, '%Y%m') < s.until)
WHERE o.arr_city <> '' AND o.arr_city IS DISTINCT FROM s.resident_city
GROUP BY 1, 2
"""

RESIDENT_ACCURACY_SQL = """
WITH d AS (SELECT DISTINCT user_id, city, CAST(event_time AS DATE) AS day FROM geo_pings WHERE user_id <> 'NULL' AND city <> ''),
s AS (SELECT *, row_number() OVER () AS n, CAST(try_strptime(period, '%Y%m') AS DATE) + INTERVAL 1 MONTH AS month FROM resident_city_snapshots)
SELECT s.period, s.resident_city, count(DISTINCT s.n) AS users, count(DISTINCT CASE WHEN d.day IS NOT NULL THEN s.n END) AS seen_users,
       count(d.day) AS city_days, count(CASE WHEN d.city = s.resident_city THEN 1 END) AS resident_days,
       count(CASE WHEN list_contains(string_split(s.active_city, ','), d.city) THEN 1 END) AS active_days
FROM s LEFT JOIN d ON d.user_id = s.user_id AND date_trunc('month', d.day) = s.month
GROUP BY 1, 2
"""
