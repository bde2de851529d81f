"""Resident-city models: fuse weighted evidence, rank cities per user.

Variants
--------
weekly (current)  phone 0.2, travel 0.25, pings 0.5, birth city 0.05;
                  blanks merge into the unknown city, scored 0.
travel-heavy      contact phones 0.1, travel 0.6, pings 0.2, birth 0.1.
draft             travel-heavy with a looser order window.
legacy            profile phone city 1, fallback contact phones 1,
                  travel 1, active days 0.5, invoice addresses 1.2.

Plan shape: the fused evidence is shuffled once by user_id; the sum per
(user, city), the per-user ranking and the per-user collection of the
top cities all reuse that partitioning.  Evidence rows per user are
bounded by the number of cities, so a heavy user does not make a heavy
partition here; the heavy inputs (pings, legs) are reduced by partial
aggregation inside each signal first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import (
    CURRENT_WEIGHTS,
    TRAVEL_HEAVY_WEIGHTS,
    UNKNOWN_CITY,
    Weights,
)
from tagloom.operators import evidence as ev
from tagloom.operators.relational import (
    count_by,
    label_unknown,
    own_legs,
    rank_within,
    union_evidence,
)

SIGNAL_ORDER = ("phone", "travel", "ping", "birth")


def fuse_evidence(signals: list[DataFrame], unknown_label: str | None = None) -> DataFrame:
    """(user_id, city, score): summed rates per (user, city).

    With `unknown_label`, NULL and '' cities become that label, and the label
    scores 0, also where a city was stored under it.  Scores are not renormalised.
    """
    u = union_evidence(*signals)
    if unknown_label is not None:
        u = u.withColumn("city", label_unknown("city", unknown_label)).withColumn(
            "rate", F.when(F.col("city") == unknown_label, F.lit(0.0)).otherwise(F.col("rate")))
    return u.repartition("user_id").groupBy("user_id", "city").agg(F.sum("rate").alias("score"))


def resident_and_active(ranking: DataFrame, k: int = 4) -> DataFrame:
    """(user_id, active_city, resident_city) from a ranking with rk.

    resident_city is rank 1; active_city joins ranks 1..k with ',' in rank order.
    """
    top = ranking.where(F.col("rk") <= k)
    ordered = F.array_sort(F.collect_list(F.struct("rk", "city")))
    return top.groupBy("user_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["city"]), ",").alias("active_city"),
        F.min_by("city", "rk").alias("resident_city"))


# ----------------------------------------------------------- weekly model

def weekly_own_legs(users, orders, segments, order_since) -> DataFrame:
    """Own legs of ticketed orders since `order_since`, segment on the order's day."""
    return own_legs(users, orders, segments, order_since=order_since, same_day=True)


# Own-leg columns the signals read; legs are projected to these before
# they are shared by several signals.
LEG_COLUMNS = ["user_id", "contact_phone", "invoice_address", "dep_city", "arr_city"]


def _shared(own: DataFrame, keep) -> DataFrame:
    """Project own legs to what the signals read and hand them to `keep`.

    `keep` (for example a lineage cut to shared storage) makes the join
    that finds own legs run once for all signals instead of once each.
    """
    own = own.select(*LEG_COLUMNS)
    return keep(own) if keep is not None else own


def weekly_signals(users, orders, segments, pings, prefixes, order_since, ping_since,
                   weights: Weights = CURRENT_WEIGHTS, own: DataFrame | None = None,
                   keep=None) -> dict[str, DataFrame]:
    own = own if own is not None else _shared(weekly_own_legs(users, orders, segments, order_since), keep)
    return {
        "phone": ev.phone_evidence(users, own, prefixes, weights.phone),
        "travel": ev.travel_evidence(own, weights.travel),
        "ping": ev.ping_evidence(pings, ping_since, weights.ping),
        "birth": ev.birth_city_evidence(users, weights.birth),
    }


def current_ranking(signals: dict[str, DataFrame]) -> DataFrame:
    """(user_id, city, score, rk) with blanks merged into the unknown city."""
    fused = fuse_evidence([signals[k] for k in SIGNAL_ORDER], UNKNOWN_CITY)
    return rank_within(fused).select("user_id", "city", "score", "rk")


def resident_city(signals: dict[str, DataFrame], k: int = 4) -> DataFrame:
    return resident_and_active(current_ranking(signals), k).select("user_id", "active_city", "resident_city")


# ----------------------------------------------------- travel-heavy model

def travel_heavy_signals(users, orders, segments, pings, prefixes, order_since, ping_since,
                         weights: Weights = TRAVEL_HEAVY_WEIGHTS, same_day: bool = True,
                         keep=None) -> dict[str, DataFrame]:
    """Signals of the travel-heavy model; `same_day=False` gives the draft's looser legs."""
    if same_day:
        own = weekly_own_legs(users, orders, segments, order_since)
    else:
        own = own_legs(users, orders, segments, order_since=order_since, same_day=False,
                       segment_since=order_since)
    own = _shared(own, keep)
    return {
        "phone": ev.contact_phone_evidence(own, prefixes, weights.phone),
        "travel": ev.travel_evidence(own, weights.travel),
        "ping": ev.ping_evidence(pings, ping_since, weights.ping),
        "birth": ev.birth_city_evidence(users, weights.birth),
    }


def ranked_cities(signals: dict[str, DataFrame]) -> DataFrame:
    """(user_id, city, rk): every city, not relabelled, NULL cities ranked last."""
    fused = fuse_evidence([signals[k] for k in SIGNAL_ORDER])
    return rank_within(fused).select("user_id", "city", "rk")


def signal_trace(signals: dict[str, DataFrame]) -> DataFrame:
    """Per (user, city): each signal's rate side by side, total and rank."""
    tagged = None
    for kind in SIGNAL_ORDER:
        part = signals[kind].select("user_id", "city", F.col("rate").cast("double").alias("rate"),
                                    F.lit(kind).alias("kind"))
        tagged = part if tagged is None else tagged.unionByName(part)
    wide = tagged.repartition("user_id").groupBy("user_id", "city").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("rate"))).alias(k) for k in SIGNAL_ORDER],
        F.sum("rate").alias("total"))
    return rank_within(wide, score="total").select(
        "user_id", "city", *SIGNAL_ORDER, "total", "rk")


# ------------------------------------------------------- weekly reports

def evidence_row_counts(own: DataFrame, signals: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the weekly job's intermediates, one row per relation."""
    parts = [("own_segments", own)] + [(k, signals[k]) for k in SIGNAL_ORDER]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def evidence_coverage(signals: dict[str, DataFrame]) -> DataFrame:
    """(signals, users): users per combination of evidence kinds."""
    flags = None
    for bit, kind in enumerate(SIGNAL_ORDER):
        part = signals[kind].select("user_id", F.lit(1 << bit).alias("bit"))
        flags = part if flags is None else flags.unionByName(part)
    per_user = flags.groupBy("user_id").agg(F.bit_or("bit").alias("mask"))
    names = F.concat_ws("+", *[
        F.when((F.col("mask").bitwiseAND(1 << bit)) != 0, F.lit(kind))
        for bit, kind in enumerate(SIGNAL_ORDER)])
    return per_user.groupBy(names.alias("signals")).agg(F.count(F.lit(1)).alias("users"))


def resident_city_counts(result: DataFrame) -> DataFrame:
    """(city, residents, active_users) over a resident-city result."""
    residents = count_by(result.select(F.col("resident_city").alias("city")), ["city"], "residents")
    active = (result.select("user_id", F.explode(F.split("active_city", ",", -1)).alias("city"))
                    .groupBy("city").agg(F.count_distinct("user_id").alias("active_users")))
    return (active.join(residents, "city", "full")
                  .select("city", F.coalesce("residents", F.lit(0)).cast("bigint").alias("residents"),
                          F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))


def tier_by_resident_city(result: DataFrame, tiers: DataFrame) -> DataFrame:
    """(resident_city, travel_type, users); users without a tier count under 'none'.

    Both inputs hold one row per user, so a plain count is the number of
    distinct users and needs no distinct aggregation.
    """
    joined = result.select("user_id", "resident_city").join(tiers, "user_id", "left")
    return (joined.withColumn("travel_type", F.coalesce("travel_type", F.lit("none")))
                  .groupBy("resident_city", "travel_type")
                  .agg(F.count(F.lit(1)).alias("users")))


def resident_changes(snapshots: DataFrame, period: str, previous: str) -> DataFrame:
    """(user_id, previous_city, current_city, changed) between two stored periods.

    A user present in only one period has NULL on the other side and
    counts as changed; NULL equals only NULL.
    """
    def side(p: str, name: str) -> DataFrame:
        return snapshots.where(F.col("period") == p).select("user_id", F.col("resident_city").alias(name))
    j = side(previous, "previous_city").join(side(period, "current_city"), "user_id", "full")
    return j.select("user_id", "previous_city", "current_city",
                    (~F.col("previous_city").eqNullSafe(F.col("current_city"))).alias("changed"))


def profile_tags(result: DataFrame, tiers: DataFrame) -> DataFrame:
    return (result.join(tiers, "user_id", "left")
                  .select("user_id", "resident_city", "active_city", "travel_type"))


# ---------------------------------------------------------- legacy model

def legacy_own_legs(users, orders, segments) -> DataFrame:
    """Own legs over all order history, segment matched on order_id alone."""
    return own_legs(users, orders, segments, order_since=None, same_day=False)


def legacy_signals(users, orders, segments, pings, prefixes, ping_since,
                   invoice_fallback: bool = False, keep=None) -> dict[str, DataFrame]:
    own_all = _shared(legacy_own_legs(users, orders, segments), keep)
    travel = ev.legacy_travel_evidence(own_all)
    shares = ev.invoice_address_share(own_all)
    return {
        "profile": ev.profile_city_evidence(users),
        "fallback_phone": ev.fallback_phone_evidence(own_all, users, prefixes),
        "travel": travel,
        "active_days": ev.active_day_evidence(pings, ping_since),
        "invoice": ev.invoice_evidence(shares, users, travel if invoice_fallback else None),
    }


def legacy_ranking(signals: dict[str, DataFrame]) -> DataFrame:
    """(user_id, city, rate, rn): summed legacy rates ranked per user."""
    fused = fuse_evidence(list(signals.values()))
    return (rank_within(fused, out="rn")
            .select("user_id", "city", F.col("score").alias("rate"), "rn"))


def legacy_winners(ranking: DataFrame) -> DataFrame:
    return ranking.where(F.col("rn") == 1).select("user_id", "city", "rate")


def phone_travel_profile(users: DataFrame, travel: DataFrame) -> DataFrame:
    """Full outer join of profile phone city and travelled-city shares, blanks filled."""
    phone = (users.where(F.col("phone_city").isNotNull() & (F.col("phone_city") != "NULL"))
                  .select("user_id", "phone_city"))
    j = phone.join(travel.select("user_id", "city", "rate"), "user_id", "full")
    return j.select("user_id",
                    F.coalesce("phone_city", F.lit("")).alias("phone_city"),
                    F.coalesce("city", F.lit("")).alias("city"),
                    F.coalesce("rate", F.lit(0.0)).alias("rate"))


def city_history(snapshots: DataFrame) -> DataFrame:
    """(user_id, resident_city, first_period, last_period, periods, is_current): a row per stay.

    A stay is a run of a user's stored periods with the same city; NULL equals
    NULL, and a missing period doesn't end a stay.  The last stay is current.
    """
    timeline = Window.partitionBy("user_id").orderBy("period", "resident_city")
    moved = F.lag(F.struct("resident_city")).over(timeline)
    rows = snapshots.select("user_id", "period", "resident_city", F.when(
        moved.isNull() | ~moved["resident_city"].eqNullSafe(F.col("resident_city")), 1).otherwise(0).alias("moved"))
    stays = (rows.withColumn("stay", F.sum("moved").over(timeline)).groupBy("user_id", "stay", "resident_city")
             .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count(F.lit(1)).alias("periods")))
    return stays.select("user_id", "resident_city", "first_period", "last_period", "periods",
                        (F.col("stay") == F.max("stay").over(Window.partitionBy("user_id"))).alias("is_current"))
