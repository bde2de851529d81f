"""Ping timelines: visits, trip flags and the off-trip location signal.

Tickets start two days before the ping window so that a trip that began
just before it still explains the first pings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from tagloom.operators import trips
from tagloom.operators.evidence import kept_pings
from tagloom.operators.relational import heavy_values

TICKET_LEAD_DAYS = 2


def ticket_start(ping_since: _dt.date) -> _dt.date:
    return ping_since - _dt.timedelta(days=TICKET_LEAD_DAYS)


def heavy_users(pings: DataFrame, ping_since: _dt.date) -> list[str]:
    """Users with more than a thousandth of the kept pings, found from one column."""
    return heavy_values(kept_pings(pings, ping_since).select("user_id"), "user_id")


def visits(pings: DataFrame, ping_since: _dt.date) -> DataFrame:
    """(user_id, city, event_time): kept pings with runs in one city collapsed."""
    return trips.collapse_repeats(kept_pings(pings, ping_since).select("user_id", "city", "event_time"))


def flagged_pings(pings: DataFrame, orders: DataFrame, segments: DataFrame, ping_since: _dt.date,
                  users: DataFrame | None = None) -> DataFrame:
    tickets = trips.booked_tickets(orders, segments, ticket_start(ping_since), users)
    p = kept_pings(pings, ping_since).select("user_id", "city", "event_time")
    return trips.flag_trip_pings(p, tickets, heavy=heavy_users(pings, ping_since))


def flagged_visits(pings: DataFrame, orders: DataFrame, segments: DataFrame, ping_since: _dt.date,
                   users: DataFrame | None = None) -> DataFrame:
    """Visits flagged by their first ping (flag depends only on that ping)."""
    tickets = trips.booked_tickets(orders, segments, ticket_start(ping_since), users)
    return trips.flag_trip_pings(visits(pings, ping_since), tickets, heavy=heavy_users(pings, ping_since)).select(
        "user_id", "city", "event_time", "flag")


def itineraries(orders: DataFrame, segments: DataFrame, ping_since: _dt.date) -> DataFrame:
    return trips.collect_itinerary(trips.booked_tickets(orders, segments, ticket_start(ping_since)))


def pings_with_itinerary(pings: DataFrame, orders: DataFrame, segments: DataFrame,
                         ping_since: _dt.date) -> DataFrame:
    p = kept_pings(pings, ping_since).select("user_id", "city", "event_time", "event_date")
    return trips.attach_itinerary(p, itineraries(orders, segments, ping_since), heavy_users(pings, ping_since))


# Reference SQL (DuckDB dialect) over the input tables, run dates as defaults.
_KEPT = ("SELECT user_id, city, event_time, event_date FROM geo_pings "
         "WHERE event_date >= DATE '2025-12-01' AND user_id <> 'NULL'")
_TICKETS = """SELECT o.user_id, s.dep_time, s.dep_city, s.arr_city, s.passenger_uid
FROM air_orders o JOIN air_segments s ON s.order_id = o.order_id
WHERE o.status IN ('5','52','53','71','73','74','75') AND s.dep_time >= TIMESTAMP '2025-11-29 00:00:00'
  AND s.dep_time IS NOT NULL AND s.dep_city IS NOT NULL AND s.arr_city IS NOT NULL"""
_OWN_TICKETS = f"""SELECT t.* FROM ({_TICKETS}) t JOIN user_info u ON u.user_id = t.user_id
WHERE t.passenger_uid = u.id_card OR t.passenger_uid = u.passport"""

COLLAPSE_REPEATS_SQL = f"""SELECT user_id, city, event_time FROM (
  SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS prev FROM ({_KEPT})
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, city ASC NULLS FIRST))
WHERE rn = 1 OR prev IS DISTINCT FROM city"""


def _flag(pings_sql: str, tickets_sql: str) -> str:
    return f"""SELECT p.user_id, p.city, p.event_time,
  CASE WHEN EXISTS (SELECT 1 FROM ({tickets_sql}) t WHERE t.user_id = p.user_id AND (
       (t.dep_city = p.city AND t.dep_city <> '' AND p.event_time < t.dep_time + INTERVAL 1 HOUR)
    OR (t.arr_city = p.city AND t.arr_city <> '' AND p.event_time > t.dep_time))) THEN 1 ELSE 0 END AS flag
FROM ({pings_sql}) p"""


def _off_trip(visits_sql: str) -> str:
    return f"""SELECT user_id, city, rate FROM (
  SELECT user_id, city, count(*) FILTER (WHERE flag = 0) AS free,
         CAST(0.5 AS DOUBLE) * count(*) FILTER (WHERE flag = 0) / sum(count(*)) OVER (PARTITION BY user_id) AS rate
  FROM ({visits_sql}) GROUP BY user_id, city) WHERE free > 0"""


FLAG_TRIP_PINGS_SQL = _flag(_KEPT, _TICKETS)
VISIT_FLAGS_DUMP_SQL = _flag(COLLAPSE_REPEATS_SQL, _TICKETS)
OFF_TRIP_EVIDENCE_SQL = _off_trip(VISIT_FLAGS_DUMP_SQL)
OFF_TRIP_EVIDENCE_OWN_TICKETS_SQL = _off_trip(_flag(COLLAPSE_REPEATS_SQL, _OWN_TICKETS))
USER_ITINERARIES_SQL = f"""SELECT user_id,
  list({{'dep_time': dep_time, 'dep_city': dep_city, 'arr_city': arr_city}} ORDER BY dep_time, dep_city, arr_city) AS tickets
FROM ({_TICKETS}) GROUP BY user_id"""
PINGS_WITH_ITINERARY_SQL = f"""SELECT p.user_id, p.city, p.event_time, p.event_date, i.tickets
FROM ({_KEPT}) p LEFT JOIN ({USER_ITINERARIES_SQL}) i ON i.user_id = p.user_id"""
