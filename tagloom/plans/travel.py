"""Travel-frequency tags from a user's own flight segments.

own_order_counts   per order of the last 36 months: segments the booker flew.
own_order_details  every in-window segment of those orders, companions included.
travel_frequency   own segments of the last 12 months mapped to a tier.
tier_backfill      the tiers that monthly runs over a range of past dates would have stored.
ownership_audit    why segments do or don't count as the booker's own, per month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import TICKETED_STATUSES, TIER_EDGES, TIER_LABELS, months_before
from tagloom.functions.columns import bucketize
from tagloom.operators.relational import own_legs, since

DETAIL_COLUMNS = ["order_id", "user_id", "sex", "birthday", "passenger_uid", "dep_time",
                  "create_time", "dep_code", "arr_code", "arr_country_type", "dep_country_type",
                  "dep_city", "arr_city", "dt"]


def own_order_counts(users: DataFrame, orders: DataFrame, segments: DataFrame,
                     as_of: _dt.date, months: int = 36) -> DataFrame:
    """(user_id, order_id, travel_time, dt): own segment rows per in-window order.

    Orders and segments are each bounded to the window by their own dt and
    joined on order_id alone; dt is the order's.
    """
    bound = months_before(as_of, months)
    legs = own_legs(users, orders, segments, order_since=bound, same_day=False, segment_since=bound)
    return (legs.groupBy("user_id", "order_id", "dt")
                .agg(F.count(F.lit(1)).alias("travel_time"))
                .select("user_id", "order_id", "travel_time", "dt"))


def own_window_legs(users: DataFrame, orders: DataFrame, segments: DataFrame,
                    as_of: _dt.date, months: int = 36) -> DataFrame:
    """Own legs of the window: ticketed orders and segments both since the bound."""
    bound = months_before(as_of, months)
    return own_legs(users, orders, segments, order_since=bound, same_day=False, segment_since=bound)


def legs_by_area(legs: DataFrame, areas: DataFrame) -> DataFrame:
    """(user_id, area, legs): legs whose arr_code an airport area lists, per area.

    A leg counts once under each distinct area listing its code; codes
    match as exact text.
    """
    codes = areas.select(F.col("code").alias("arr_code"), "area").distinct()
    return (legs.select("user_id", "arr_code").join(codes, "arr_code", "inner")
                .groupBy("user_id", "area").agg(F.count(F.lit(1)).alias("legs")))


def own_order_details(counts: DataFrame, segments: DataFrame, as_of: _dt.date,
                      months: int = 36) -> DataFrame:
    """Every in-window segment of the counted orders, with the booker and the order's dt."""
    bound = months_before(as_of, months)
    segs = since(segments, "dt", bound).drop("dt")
    orders = counts.select("order_id", "user_id", "dt")
    return segs.join(orders, "order_id", "inner").select(*DETAIL_COLUMNS)


def travel_frequency(counts: DataFrame, as_of: _dt.date, months: int = 12) -> DataFrame:
    """(user_id, travel_type): the tier of each user's own segments in the window."""
    recent = since(counts, "dt", months_before(as_of, months))
    n = recent.groupBy("user_id").agg(F.sum("travel_time").alias("n"))
    return n.select("user_id", bucketize("n", TIER_EDGES, TIER_LABELS).alias("travel_type"))


def month_starts(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The first days of the months from `first` to `last`, which must be such days themselves."""
    if first.day != 1 or last.day != 1 or first > last:
        raise ValueError(f"not a range of month starts: {first} to {last}")
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [_dt.date(m // 12, m % 12 + 1, 1) for m in months]


def tier_backfill(users: DataFrame, orders: DataFrame, segments: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(user_id, period, segments, travel_type): the monthly tier as each past run would have stored it.

    A run on the first day of a month sees orders and segments filed before it,
    orders of 12 months and segments of 36.  Own segments are counted once per
    user, order month and segment month; each count is then spread over the
    runs that see both months, so the tables are read once for all runs.
    """
    before = F.lit(last)
    legs = own_legs(users, orders.where(F.col("dt") < before), segments.where(F.col("dt") < before).withColumn("filed", F.col("dt")),
                    order_since=months_before(first, 12), same_day=False, segment_since=months_before(first, 36))
    ordered, filed = F.trunc("dt", "month").alias("ordered"), F.trunc("filed", "month").alias("filed")
    monthly = legs.groupBy("user_id", ordered, filed).agg(F.count(F.lit(1)).alias("n"))
    start = F.greatest(F.add_months("ordered", 1), F.add_months("filed", 1), F.lit(first))
    end = F.least(F.add_months("ordered", 12), F.add_months("filed", 36), F.lit(last))
    runs = F.explode(F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))))
    counts = (monthly.select("user_id", "n", runs.alias("as_of")).groupBy("user_id", F.date_format("as_of", "yyyyMM").alias("period"))
              .agg(F.sum("n").alias("segments")))
    return counts.withColumn("travel_type", bucketize("segments", TIER_EDGES, TIER_LABELS))


def ownership_audit(users: DataFrame, orders: DataFrame, segments: DataFrame) -> DataFrame:
    """(month, reason, segments): why segments count as the booker's own, or not.

    Each segment has the first reason that applies: no_order, not_ticketed,
    no_user (the booker has no profile), own, other_day (own, but filed on
    another day than the order), near_match (the passenger is the booker but
    for outer spaces or the case of A to Z), other_passenger.
    """
    def plain(c: str):
        return F.translate(F.trim(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    o = orders.select("order_id", "user_id", "status", F.col("dt").alias("ordered"), F.lit(True).alias("has_order"))
    u = users.select("user_id", "id_card", "passport", F.lit(True).alias("has_user"))
    passenger = F.col("passenger_uid")
    same = (passenger == F.col("id_card")) | (passenger == F.col("passport"))
    near = (plain("passenger_uid") == plain("id_card")) | (plain("passenger_uid") == plain("passport"))
    reason = (F.when(F.col("has_order").isNull(), "no_order")
              .when(~F.coalesce(F.col("status").isin(list(TICKETED_STATUSES)), F.lit(False)), "not_ticketed")
              .when(F.col("has_user").isNull(), "no_user")
              .when(same, F.when(F.col("dt") == F.col("ordered"), "own").otherwise("other_day"))
              .when(near, "near_match").otherwise("other_passenger"))
    joined = segments.select("order_id", "passenger_uid", "dt").join(o, "order_id", "left").join(u, "user_id", "left")
    return (joined.groupBy(F.trunc("dt", "month").alias("month"), reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("segments")))


# Reference SQL (DuckDB dialect) stating the same results over the input
# tables registered as views under their own names, for tests.
OWN_ORDER_COUNTS_SQL = """
SELECT o.user_id, o.order_id, count(*)::BIGINT AS travel_time, o.dt
FROM air_orders o
JOIN air_segments s ON s.order_id = o.order_id
JOIN user_info u ON u.user_id = o.user_id
WHERE o.status IN ('5','52','53','71','73','74','75')
  AND o.dt >= DATE '2023-12-01' AND s.dt >= DATE '2023-12-01'
  AND (s.passenger_uid = u.id_card OR s.passenger_uid = u.passport)
GROUP BY o.user_id, o.order_id, o.dt
"""

OWN_ORDER_DETAILS_SQL = f"""
WITH c AS ({OWN_ORDER_COUNTS_SQL})
SELECT s.order_id, c.user_id, s.sex, s.birthday, s.passenger_uid, s.dep_time, s.create_time,
       s.dep_code, s.arr_code, s.arr_country_type, s.dep_country_type, s.dep_city, s.arr_city, c.dt
FROM air_segments s JOIN c ON s.order_id = c.order_id
WHERE s.dt >= DATE '2023-12-01'
"""


def _tier_sql(bound: str) -> str:
    return f"""
WITH c AS ({OWN_ORDER_COUNTS_SQL}),
n AS (SELECT user_id, sum(travel_time) AS n FROM c WHERE dt >= DATE '{bound}' GROUP BY user_id)
SELECT user_id, CASE WHEN n < 5 THEN '低频' WHEN n < 15 THEN '普通'
                     WHEN n < 25 THEN '高频' ELSE '超高频' END AS travel_type
FROM n
"""


TRAVEL_FREQUENCY_TIER_SQL = _tier_sql("2025-12-01")
TRAVEL_FREQUENCY_TIER_36M_SQL = _tier_sql("2023-12-01")

ABROAD_LEGS_BY_AREA_SQL = f"""
WITH legs AS (
  SELECT o.user_id, s.arr_code
  FROM air_orders o
  JOIN air_segments s ON s.order_id = o.order_id
  JOIN user_info u ON u.user_id = o.user_id
  WHERE o.status IN ('5','52','53','71','73','74','75')
    AND o.dt >= DATE '2023-12-01' AND s.dt >= DATE '2023-12-01'
    AND (s.passenger_uid = u.id_card OR s.passenger_uid = u.passport)),
areas AS (
  SELECT DISTINCT cells[4] AS code, ['澳新', '欧美', '东南亚', '日韩', '中东'][sheet + 1] AS area
  FROM airport_sheet_rows
  WHERE row_index <> 0 AND sheet BETWEEN 0 AND 4 AND coalesce(cells[4], '') <> '')
SELECT legs.user_id, areas.area, count(*) AS legs
FROM legs JOIN areas ON areas.code = legs.arr_code
GROUP BY legs.user_id, areas.area
"""

TIER_BACKFILL_SQL = """
WITH runs AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-09-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d)),
n AS (
  SELECT o.user_id, r.as_of, count(*) AS segments
  FROM runs r
  JOIN air_orders o ON o.dt < r.as_of AND o.dt >= r.as_of - INTERVAL 12 MONTH
  JOIN air_segments s ON s.order_id = o.order_id AND s.dt < r.as_of AND s.dt >= r.as_of - INTERVAL 36 MONTH
  JOIN user_info u ON u.user_id = o.user_id
  WHERE o.status IN ('5','52','53','71','73','74','75')
    AND (s.passenger_uid = u.id_card OR s.passenger_uid = u.passport)
  GROUP BY o.user_id, r.as_of)
SELECT user_id, strftime(as_of, '%Y%m') AS period, segments,
       CASE WHEN segments < 5 THEN '低频' WHEN segments < 15 THEN '普通'
            WHEN segments < 25 THEN '高频' ELSE '超高频' END AS travel_type
FROM n
"""

OWNERSHIP_AUDIT_SQL = """
WITH a AS (
  SELECT s.passenger_uid AS p, s.dt, o.order_id, o.status, o.dt AS ordered, u.user_id, u.id_card AS c, u.passport AS q,
         translate(trim(s.passenger_uid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS p2,
         translate(trim(u.id_card, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c2,
         translate(trim(u.passport, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS q2
  FROM air_segments s LEFT JOIN air_orders o ON o.order_id = s.order_id LEFT JOIN user_info u ON u.user_id = o.user_id)
SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
       CASE WHEN order_id IS NULL THEN 'no_order'
            WHEN status IS NULL OR status NOT IN ('5','52','53','71','73','74','75') THEN 'not_ticketed'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN (p = c OR p = q) AND dt = ordered THEN 'own'
            WHEN p = c OR p = q THEN 'other_day'
            WHEN p2 = c2 OR p2 = q2 THEN 'near_match'
            ELSE 'other_passenger' END AS reason, count(*) AS segments
FROM a GROUP BY ALL
"""
