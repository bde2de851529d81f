"""Reference SQL (DuckDB dialect) for the resident-city models and signals.

Each constant states one result directly over the input tables,
registered as views under their own names, with the run's default dates
(orders and pings since 2025-12-01, period 202612).  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from tagloom.plans.travel import TRAVEL_FREQUENCY_TIER_SQL

_TICKETED = "('5','52','53','71','73','74','75')"
_SINCE = "DATE '2025-12-01'"


def _own(where_dt: str, join_dt: bool) -> str:
    on_dt = " AND s.dt = o.dt" if join_dt else ""
    return f"""SELECT o.user_id, s.order_id, s.passenger_uid, o.contact_phone, o.invoice_address,
       s.dep_city, s.arr_city, s.dep_time, o.dt
FROM air_orders o JOIN air_segments s ON s.order_id = o.order_id{on_dt}
JOIN user_info u ON u.user_id = o.user_id
WHERE o.status IN {_TICKETED} {where_dt}
  AND (s.passenger_uid = u.id_card OR s.passenger_uid = u.passport)"""


OWN_CURRENT = _own(f"AND o.dt >= {_SINCE}", True)
OWN_DRAFT = _own(f"AND o.dt >= {_SINCE} AND s.dt >= {_SINCE}", False)
OWN_ALL = _own("", False)


def _share(source: str, key: str, weight: str = "1.0") -> str:
    return (f"SELECT user_id, {key}, CAST({weight} AS DOUBLE) * count(*) / "
            f"sum(count(*)) OVER (PARTITION BY user_id) AS share FROM ({source}) GROUP BY user_id, {key}")


def _prefix_rate(votes: str, weight: str) -> str:
    return (f"SELECT sh.user_id, p.city, CAST({weight} AS DOUBLE) * sum(sh.share) AS rate "
            f"FROM ({_share(votes, 'prefix')}) sh JOIN phone_prefixes p ON p.prefix = sh.prefix "
            f"GROUP BY sh.user_id, p.city")


def _phone(own: str, weight: str, profile: bool) -> str:
    votes = f"SELECT user_id, substr(contact_phone, 1, 7) AS prefix FROM ({own})"
    if profile:
        votes = f"SELECT user_id, substr(phone_number, 1, 7) AS prefix FROM user_info UNION ALL {votes}"
    return _prefix_rate(votes, weight)


def _travel(own: str, weight: str) -> str:
    ends = f"SELECT user_id, dep_city AS city FROM ({own}) UNION ALL SELECT user_id, arr_city FROM ({own})"
    return f"SELECT user_id, city, share AS rate FROM ({_share(ends, 'city', weight)})"


_KEPT_PINGS = f"SELECT * FROM geo_pings WHERE event_date >= {_SINCE} AND user_id <> 'NULL'"


def _ping(weight: str) -> str:
    return f"SELECT user_id, city, share AS rate FROM ({_share(_KEPT_PINGS, 'city', weight)})"


def _birth(weight: str) -> str:
    return f"SELECT user_id, born_city AS city, CAST({weight} AS DOUBLE) AS rate FROM user_info"


OWN_SEGMENTS_SQL = OWN_CURRENT
TICKETED_ORDERS_SQL = f"SELECT * FROM air_orders WHERE status IN {_TICKETED}"
PHONE_EVIDENCE_SQL = _phone(OWN_CURRENT, "0.2", True)
CONTACT_PHONE_EVIDENCE_SQL = _phone(OWN_CURRENT, "0.1", False)
FALLBACK_PHONE_EVIDENCE_SQL = _phone(
    f"SELECT * FROM ({OWN_ALL}) WHERE user_id IN (SELECT user_id FROM user_info WHERE phone_city IS NULL)",
    "1.0", False)
PROFILE_CITY_EVIDENCE_SQL = ("SELECT user_id, phone_city AS city, CAST(1.0 AS DOUBLE) AS rate FROM user_info "
                             "WHERE phone_city IS NOT NULL AND phone_city <> 'NULL'")
BIRTH_CITY_EVIDENCE_SQL = _birth("0.05")
TRAVEL_EVIDENCE_SQL = _travel(OWN_CURRENT, "0.25")
PING_EVIDENCE_SQL = _ping("0.5")

_LEGACY_ENDS = (f"SELECT user_id, dep_city AS city FROM ({OWN_ALL}) WHERE dep_city IS NOT NULL "
                f"UNION ALL SELECT user_id, arr_city FROM ({OWN_ALL}) WHERE arr_city IS NOT NULL "
                f"UNION ALL SELECT user_id, '' FROM ({OWN_ALL}) WHERE dep_city IS NULL AND arr_city IS NULL")
LEGACY_TRAVEL_EVIDENCE_SQL = (f"SELECT user_id, city, share AS rate FROM ({_share(_LEGACY_ENDS, 'city')}) "
                              "WHERE city <> ''")
DISTINCT_CITY_DAYS_SQL = f"SELECT DISTINCT user_id, city, event_date FROM ({_KEPT_PINGS})"
ACTIVE_DAY_EVIDENCE_SQL = (f"SELECT user_id, city, share AS rate FROM "
                           f"({_share(DISTINCT_CITY_DAYS_SQL, 'city', '0.5')}) "
                           "WHERE city IS NOT NULL AND city <> ''")
INVOICE_ADDRESS_SHARE_SQL = (
    "SELECT user_id, invoice_address, share AS rate FROM ("
    + _share(f"SELECT * FROM ({OWN_ALL}) WHERE invoice_address IS NOT NULL AND invoice_address <> 'NULL'",
             "invoice_address") + ")")

_INVOICE_JOINED = f"""SELECT s.user_id, s.invoice_address, s.rate AS share, u.phone_city,
  coalesce(u.phone_city IS NOT NULL AND u.phone_city <> '' AND contains(s.invoice_address, u.phone_city), false) AS hit
FROM ({INVOICE_ADDRESS_SHARE_SQL}) s LEFT JOIN user_info u ON u.user_id = s.user_id"""

_INVOICE_CREDITS = f"SELECT user_id, phone_city AS city, share FROM ({_INVOICE_JOINED}) WHERE hit"
_FALLBACK_CREDITS = f"""SELECT DISTINCT j.user_id, j.invoice_address, t.city, j.share
FROM ({_INVOICE_JOINED}) j JOIN (SELECT DISTINCT user_id, city FROM ({LEGACY_TRAVEL_EVIDENCE_SQL})) t
  ON t.user_id = j.user_id AND NOT j.hit AND contains(j.invoice_address, t.city)"""

INVOICE_EVIDENCE_SQL = (f"SELECT user_id, city, CAST(1.2 AS DOUBLE) * sum(share) AS rate "
                        f"FROM ({_INVOICE_CREDITS}) GROUP BY user_id, city")
INVOICE_EVIDENCE_FALLBACK_SQL = (
    f"SELECT user_id, city, CAST(1.2 AS DOUBLE) * sum(share) AS rate FROM ("
    f"{_INVOICE_CREDITS} UNION ALL SELECT user_id, city, share FROM ({_FALLBACK_CREDITS})) "
    f"GROUP BY user_id, city")


def _legacy_ranking(invoice: str) -> str:
    parts = [PROFILE_CITY_EVIDENCE_SQL, FALLBACK_PHONE_EVIDENCE_SQL, LEGACY_TRAVEL_EVIDENCE_SQL,
             ACTIVE_DAY_EVIDENCE_SQL, invoice]
    union = " UNION ALL ".join(f"SELECT user_id, city, rate FROM ({p})" for p in parts)
    return f"""SELECT user_id, city, rate,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(rate, 9) DESC, city ASC NULLS LAST) AS INTEGER) AS rn
FROM (SELECT user_id, city, sum(rate) AS rate FROM ({union}) GROUP BY user_id, city)"""


LEGACY_CITY_RANKING_SQL = _legacy_ranking(INVOICE_EVIDENCE_SQL)
LEGACY_CITY_RANKING_FALLBACK_SQL = _legacy_ranking(INVOICE_EVIDENCE_FALLBACK_SQL)
LEGACY_RESIDENT_WINNERS_SQL = f"SELECT user_id, city, rate FROM ({LEGACY_CITY_RANKING_SQL}) WHERE rn = 1"
PHONE_TRAVEL_PROFILE_SQL = f"""SELECT coalesce(p.user_id, t.user_id) AS user_id,
  coalesce(p.phone_city, '') AS phone_city, coalesce(t.city, '') AS city, coalesce(t.rate, 0.0) AS rate
FROM (SELECT user_id, phone_city FROM user_info WHERE phone_city IS NOT NULL AND phone_city <> 'NULL') p
FULL JOIN ({LEGACY_TRAVEL_EVIDENCE_SQL}) t ON p.user_id = t.user_id"""


def _weekly_signals(own: str, weights: tuple[str, str, str, str], profile: bool) -> dict[str, str]:
    return {"phone": _phone(own, weights[0], profile), "travel": _travel(own, weights[1]),
            "ping": _ping(weights[2]), "birth": _birth(weights[3])}


_CURRENT = _weekly_signals(OWN_CURRENT, ("0.2", "0.25", "0.5", "0.05"), True)
_HEAVY = _weekly_signals(OWN_CURRENT, ("0.1", "0.6", "0.2", "0.1"), False)
_DRAFT = _weekly_signals(OWN_DRAFT, ("0.1", "0.6", "0.2", "0.1"), False)


def _union(signals: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT user_id, city, rate, '{k}' AS kind FROM ({v})" for k, v in signals.items())


CURRENT_CITY_RANKING_SQL = f"""SELECT user_id, city, score,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, city ASC) AS INTEGER) AS rk
FROM (SELECT user_id, city, sum(rate) AS score FROM (
  SELECT user_id, CASE WHEN city IS NULL OR city = '' THEN '未知' ELSE city END AS city,
         CASE WHEN city IS NULL OR city IN ('', '未知') THEN 0.0 ELSE rate END AS rate
  FROM ({_union(_CURRENT)})) GROUP BY user_id, city)"""

RESIDENT_CITY_WEEKLY_SQL = f"""SELECT user_id,
  string_agg(city, ',' ORDER BY rk) FILTER (WHERE rk <= 4) AS active_city,
  max(CASE WHEN rk = 1 THEN city END) AS resident_city
FROM ({CURRENT_CITY_RANKING_SQL}) GROUP BY user_id"""


def _ranked(signals: dict[str, str]) -> str:
    return f"""SELECT user_id, city, rate AS total,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(rate, 9) DESC, city ASC NULLS LAST) AS INTEGER) AS rk
FROM (SELECT user_id, city, sum(rate) AS rate FROM ({_union(signals)}) GROUP BY user_id, city)"""


TRAVEL_HEAVY_RANKING_SQL = f"SELECT user_id, city, rk FROM ({_ranked(_HEAVY)})"
DRAFT_RANKING_APPEND_SQL = f"SELECT user_id, city, rk, '202612' AS period FROM ({_ranked(_DRAFT)})"

USER_SIGNAL_TRACE_SQL = f"""SELECT user_id, city,
  sum(CASE WHEN kind = 'phone' THEN rate END) AS phone,
  sum(CASE WHEN kind = 'travel' THEN rate END) AS travel,
  sum(CASE WHEN kind = 'ping' THEN rate END) AS ping,
  sum(CASE WHEN kind = 'birth' THEN rate END) AS birth,
  sum(rate) AS total,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(sum(rate), 9) DESC, city ASC NULLS LAST) AS INTEGER) AS rk
FROM ({_union(_HEAVY)}) GROUP BY user_id, city"""

EVIDENCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'own_segments' AS relation, count(*)::BIGINT AS rows FROM ({OWN_CURRENT})"]
    + [f"SELECT '{k}', count(*)::BIGINT FROM ({v})" for k, v in _CURRENT.items()])

EVIDENCE_COVERAGE_SQL = f"""WITH k AS (
  {" UNION ALL ".join(f"SELECT DISTINCT user_id, {1 << i} AS b FROM ({v})" for i, v in enumerate(_CURRENT.values()))}
), m AS (SELECT user_id, bit_or(b) AS mask FROM k GROUP BY user_id)
SELECT concat_ws('+', CASE WHEN mask & 1 <> 0 THEN 'phone' END, CASE WHEN mask & 2 <> 0 THEN 'travel' END,
                      CASE WHEN mask & 4 <> 0 THEN 'ping' END, CASE WHEN mask & 8 <> 0 THEN 'birth' END) AS signals,
       count(*)::BIGINT AS users
FROM m GROUP BY 1"""

RESIDENT_CITY_COUNTS_SQL = f"""WITH w AS ({RESIDENT_CITY_WEEKLY_SQL}),
a AS (SELECT city, count(DISTINCT user_id) AS active_users
      FROM (SELECT user_id, unnest(string_split(active_city, ',')) AS city FROM w) GROUP BY city),
r AS (SELECT resident_city AS city, count(*) AS residents FROM w GROUP BY resident_city)
SELECT coalesce(a.city, r.city) AS city, coalesce(r.residents, 0)::BIGINT AS residents,
       coalesce(a.active_users, 0)::BIGINT AS active_users
FROM a FULL JOIN r ON a.city = r.city"""


TIER_BY_RESIDENT_CITY_SQL = f"""SELECT w.resident_city, coalesce(t.travel_type, 'none') AS travel_type,
  count(DISTINCT w.user_id)::BIGINT AS users
FROM ({RESIDENT_CITY_WEEKLY_SQL}) w LEFT JOIN ({TRAVEL_FREQUENCY_TIER_SQL}) t ON t.user_id = w.user_id
GROUP BY 1, 2"""

USER_PROFILE_TAGS_SQL = f"""SELECT w.user_id, w.resident_city, w.active_city, t.travel_type
FROM ({RESIDENT_CITY_WEEKLY_SQL}) w LEFT JOIN ({TRAVEL_FREQUENCY_TIER_SQL}) t ON t.user_id = w.user_id"""

RESIDENT_CITY_STAGING_TEXT_SQL = f"""SELECT nullif(user_id, 'NULL') AS user_id,
  nullif(active_city, 'NULL') AS active_city, nullif(resident_city, 'NULL') AS resident_city
FROM ({RESIDENT_CITY_WEEKLY_SQL})"""

PUBLISHED_PERIOD_SQL = """
SELECT user_id, nullif(active_city, 'NULL') AS active_city, nullif(resident_city, 'NULL') AS resident_city
FROM resident_city_snapshots WHERE period = '202611'
"""

CITY_HISTORY_SQL = """
WITH m AS (
  SELECT user_id, period, resident_city,
         CASE WHEN row_number() OVER w = 1 OR lag(resident_city) OVER w IS DISTINCT FROM resident_city THEN 1 ELSE 0 END AS moved
  FROM resident_city_snapshots WINDOW w AS (PARTITION BY user_id ORDER BY period, resident_city NULLS FIRST)),
s AS (SELECT *, sum(moved) OVER (PARTITION BY user_id ORDER BY period, resident_city NULLS FIRST) AS stay FROM m)
SELECT user_id, any_value(resident_city) AS resident_city, min(period) AS first_period, max(period) AS last_period,
       count(*) AS periods, stay = max(stay) OVER (PARTITION BY user_id) AS is_current
FROM s GROUP BY user_id, stay
"""
