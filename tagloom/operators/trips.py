"""Ping timelines against booked trips.

A ping is "explained by a trip" when some ticket of the same user left
its city at most an hour later, or arrived in its city before it.
Per (user, city) only the latest departure from and the earliest
departure to the city decide that, so tickets are reduced to one row per
(user, city) and joined to pings by equality instead of looping over
each user's tickets.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import OFF_TRIP_WEIGHT
from tagloom.functions.columns import plus_hours, wall_clock
from tagloom.operators.relational import document_keys, filtered_share, spread_left_join, ticketed_orders

TICKET_FIELDS = ["dep_time", "dep_city", "arr_city"]


def booked_tickets(orders: DataFrame, segments: DataFrame, dep_from: _dt.date,
                   users: DataFrame | None = None) -> DataFrame:
    """(user_id, dep_time, dep_city, arr_city) of ticketed orders since `dep_from`.

    All passengers count, owned by the booker.  With `users`, only legs
    whose passenger is the booker (ID card or passport) count.  Tickets
    with a NULL time or city are skipped.
    """
    o = ticketed_orders(orders).select("order_id", "user_id")
    s = (segments.where(F.col("dep_time") >= wall_clock(dep_from))
                 .select("order_id", "passenger_uid", *TICKET_FIELDS)
                 .dropna(subset=TICKET_FIELDS))
    t = o.join(s, "order_id", "inner")
    if users is not None:
        docs = document_keys(users).withColumnRenamed("doc", "passenger_uid")
        t = t.join(docs, ["user_id", "passenger_uid"], "inner")
    return t.select("user_id", *TICKET_FIELDS)


def collect_itinerary(tickets: DataFrame) -> DataFrame:
    """(user_id, tickets): each user's tickets sorted by time, origin, destination.

    The list is one row per user and grows with that user's bookings; the
    trip flag below does not need it.
    """
    return tickets.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(*TICKET_FIELDS))).alias("tickets"))


def attach_itinerary(pings: DataFrame, itineraries: DataFrame, heavy: Sequence[str] = ()) -> DataFrame:
    """Each ping with its user's ticket list, NULL when the user has none.

    Pings of `heavy` users are spread over several tasks.
    """
    return spread_left_join(pings, itineraries, ["user_id"], "user_id", heavy, by="event_time")


def trip_bounds(tickets: DataFrame) -> DataFrame:
    """(user_id, city, last_departure, first_arrival) per city a user's tickets touch.

    last_departure: latest dep_time of a ticket leaving the city;
    first_arrival: earliest dep_time of a ticket going to it.  Blank
    cities match nothing and are left out.
    """
    ends = tickets.select(
        "user_id", "dep_time",
        F.explode(F.array(
            F.struct(F.col("dep_city").alias("city"), F.lit(True).alias("origin")),
            F.struct(F.col("arr_city").alias("city"), F.lit(False).alias("origin")))).alias("e"))
    ends = ends.select("user_id", "dep_time", "e.city", "e.origin").where(F.col("city") != "")
    return ends.groupBy("user_id", "city").agg(
        F.max(F.when(F.col("origin"), F.col("dep_time"))).alias("last_departure"),
        F.min(F.when(~F.col("origin"), F.col("dep_time"))).alias("first_arrival"))


def flag_trip_pings(pings: DataFrame, tickets: DataFrame, grace_hours: int = 1, heavy: Sequence[str] = ()) -> DataFrame:
    """Add flag = 1 when a ticket explains the ping, else 0.

    Pings of `heavy` users are spread over several tasks.

    Explained: a ticket leaves the ping's city and the ping is earlier
    than its departure plus `grace_hours`, or a ticket goes to the city
    and the ping is later than its departure.  Both tests are strict.
    """
    bounds = trip_bounds(tickets)
    t = F.col("event_time")
    explained = ((t < plus_hours(F.col("last_departure"), grace_hours))
                 | (t > F.col("first_arrival")))
    return (spread_left_join(pings, bounds, ["user_id", "city"], "user_id", heavy, by="event_time")
                 .withColumn("flag", F.coalesce(explained, F.lit(False)).cast("int"))
                 .drop("last_departure", "first_arrival"))


def collapse_repeats(pings: DataFrame, entity: str = "user_id", time: str = "event_time",
                     value: str = "city", hours: Sequence[str] = ()) -> DataFrame:
    """Keep a row when it is the entity's first or its value differs from the previous row's.

    Order: `time`, then `value` ascending with NULL first; NULL equals
    only NULL.  The timeline is cut into (entity, day, hour) pieces so a
    heavy entity spreads over many tasks.  One window pass over each
    piece numbers its rows, finds each row's predecessor and the piece's
    last value.  Only the first row of each piece then meets the entity's
    other pieces, and is compared with the last value of the one before.

    `hours` names columns that hold the day and hour of `time` already; rows
    that are dealt out by them stay where they are.
    """
    v = F.col(value)
    day, hour = hours or ("_day", "_hour")
    piece = [entity, day, hour]
    d = pings if hours else pings.withColumn(day, F.to_date(time)).withColumn(hour, F.hour(time))
    w = Window.partitionBy(*piece).orderBy(F.col(time).asc(), v.asc_nulls_first())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = (d.withColumn("_rn", F.row_number().over(w))
          .withColumn("_prev", F.lag(value).over(w))
          .withColumn("_last", F.last(value).over(whole)))
    before = F.lag(F.struct(F.col("_last").alias("v"))).over(Window.partitionBy(entity).orderBy(day, hour))
    heads = d.where(F.col("_rn") == 1).withColumn("_before", before)
    heads = heads.where(F.col("_before").isNull() | ~F.col("_before.v").eqNullSafe(v))
    others = d.where((F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(v))
    kept = [c for c in pings.columns if c not in piece[1:]]
    return heads.select(*kept).unionAll(others.select(*kept))


def off_trip_evidence(visits: DataFrame, weight: float = OFF_TRIP_WEIGHT) -> DataFrame:
    """A city's share of the user's unflagged visits among all visits, times `weight`."""
    shares = filtered_share(visits, "user_id", "city", F.col("flag") == 0)
    return shares.select("user_id", "city", (F.lit(float(weight)) * F.col("share")).alias("rate"))
