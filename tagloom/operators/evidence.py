"""Evidence signals: each returns (user_id, city, rate).

A signal turns one kind of observation into per-city rates for a user.
The denominators matter: each share divides by all of the user's votes,
legs, pings or city-days as stated, before rows are dropped, so a
user's rates may sum to less than the signal's weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import LEGACY_ACTIVE_DAY_WEIGHT, LEGACY_INVOICE_WEIGHT, NULL_TEXT
from tagloom.functions.columns import phone_prefix
from tagloom.operators.containment import containment_join
from tagloom.operators.relational import (
    count_share,
    drop_missing,
    nonnull_endpoints,
    restrict_to_missing,
    since,
    unpivot_endpoints,
)

EVIDENCE_COLUMNS = ["user_id", "city", "rate"]


def rate_by_city(shares: DataFrame, weight: float) -> DataFrame:
    """A user's shares summed per city, times the weight."""
    return shares.groupBy("user_id", "city").agg((F.lit(float(weight)) * F.sum("share")).alias("rate"))


def _prefix_votes_to_cities(votes: DataFrame, prefixes: DataFrame, weight: float) -> DataFrame:
    """votes (user_id, prefix) -> rate per city of the resolved prefixes.

    Shares are taken before the lookup, so NULL and unknown prefixes stay
    in the denominator and the user's rates may sum below the weight.
    """
    shares = count_share(votes, "user_id", "prefix")
    lookup = prefixes.select("prefix", "city")
    return rate_by_city(shares.join(lookup, "prefix", "inner"), weight)


def phone_evidence(users: DataFrame, own: DataFrame, prefixes: DataFrame, weight: float = 0.2) -> DataFrame:
    """One vote for the profile phone plus one per own leg for its contact phone."""
    votes = users.select("user_id", phone_prefix("phone_number").alias("prefix")).unionByName(
        own.select("user_id", phone_prefix("contact_phone").alias("prefix")))
    return _prefix_votes_to_cities(votes, prefixes, weight)


def contact_phone_evidence(own: DataFrame, prefixes: DataFrame, weight: float = 0.1) -> DataFrame:
    """One vote per own leg for its contact phone."""
    votes = own.select("user_id", phone_prefix("contact_phone").alias("prefix"))
    return _prefix_votes_to_cities(votes, prefixes, weight)


def fallback_phone_evidence(own_all: DataFrame, users: DataFrame, prefixes: DataFrame,
                            weight: float = 1.0) -> DataFrame:
    """Contact-phone evidence only for users whose profile phone city is SQL NULL."""
    return contact_phone_evidence(restrict_to_missing(own_all, users, "phone_city"), prefixes, weight)


def profile_city_evidence(users: DataFrame, weight: float = 1.0) -> DataFrame:
    """A constant vote for the profile phone city unless it is NULL or 'NULL'."""
    return drop_missing(users, "phone_city").select(
        "user_id", F.col("phone_city").alias("city"), F.lit(float(weight)).alias("rate"))


def birth_city_evidence(users: DataFrame, weight: float = 0.05) -> DataFrame:
    """A constant vote for the birth city, unfiltered: every user gets a row."""
    return users.select("user_id", F.col("born_city").alias("city"), F.lit(float(weight)).alias("rate"))


def travel_evidence(own: DataFrame, weight: float = 0.25) -> DataFrame:
    """A city's share of the user's leg endpoints (twice the legs), NULLs kept."""
    return rate_by_city(count_share(unpivot_endpoints(own), "user_id", "city"), weight)


def legacy_travel_evidence(own_all: DataFrame, weight: float = 1.0) -> DataFrame:
    """Share of non-NULL endpoints; '' counts in the denominator, then is removed."""
    shares = count_share(nonnull_endpoints(own_all), "user_id", "city")
    return rate_by_city(shares.where(F.col("city") != ""), weight)


def kept_pings(pings: DataFrame, ping_since) -> DataFrame:
    """Pings on or after `ping_since` (by arrival day) whose user is not the text 'NULL'."""
    return since(pings, "event_date", ping_since).where(F.col("user_id") != F.lit(NULL_TEXT))


def ping_evidence(pings: DataFrame, ping_since, weight: float = 0.5) -> DataFrame:
    """A city's share of the user's kept pings; NULL and '' are their own cities."""
    return rate_by_city(count_share(kept_pings(pings, ping_since), "user_id", "city"), weight)


def distinct_city_days(pings: DataFrame, ping_since) -> DataFrame:
    """Distinct (user_id, city, event_date) of the kept pings."""
    return kept_pings(pings, ping_since).select("user_id", "city", "event_date").distinct()


def active_day_evidence(pings: DataFrame, ping_since, weight: float = LEGACY_ACTIVE_DAY_WEIGHT) -> DataFrame:
    """A city's share of the user's distinct city-days; blank cities only in the denominator."""
    shares = count_share(distinct_city_days(pings, ping_since), "user_id", "city")
    shares = shares.where(F.col("city").isNotNull() & (F.col("city") != ""))
    return rate_by_city(shares, weight)


def invoice_address_share(own_all: DataFrame) -> DataFrame:
    """(user_id, invoice_address, rate): an address's share of the user's addressed legs."""
    legs = drop_missing(own_all, "invoice_address")
    return (count_share(legs, "user_id", "invoice_address")
            .withColumnRenamed("share", "rate"))


def invoice_evidence(shares: DataFrame, users: DataFrame, travelled: DataFrame | None = None,
                     weight: float = LEGACY_INVOICE_WEIGHT) -> DataFrame:
    """Credit each address share to the profile phone city the address contains.

    With `travelled` (evidence whose non-blank cities the user reached),
    an address not credited to the phone city credits every travelled
    city it contains instead.
    """
    phone = users.select("user_id", "phone_city")
    s = shares.join(phone, "user_id", "left")
    hit = F.coalesce(
        F.col("phone_city").isNotNull() & (F.col("phone_city") != "")
        & F.col("invoice_address").contains(F.col("phone_city")), F.lit(False))
    s = s.withColumn("_hit", hit)
    credits = s.where("_hit").select("user_id", F.col("phone_city").alias("city"), F.col("rate").alias("share"))
    if travelled is not None:
        misses = s.where(~F.col("_hit")).select("user_id", "invoice_address", F.col("rate").alias("share"))
        cities = (travelled.where(F.col("city").isNotNull() & (F.col("city") != ""))
                  .select("user_id", "city").distinct())
        found = containment_join(misses, "invoice_address", cities, "city", keys=["user_id"])
        credits = credits.unionByName(found.select("user_id", "city", "share"))
    return rate_by_city(credits, weight)


def unknown_prefixes(users: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(prefix, users): profile phones whose first seven characters the lookup lacks.

    Such phones still count in the phone signal's denominator but credit
    no city, so this report shows which prefixes the lookup should gain.
    Missing phones (NULL, '' and 'NULL') are left out; a phone shorter
    than seven characters is its own prefix.
    """
    phones = drop_missing(users, "phone_number", (NULL_TEXT, "")).select(phone_prefix("phone_number").alias("prefix"))
    known = prefixes.select("prefix")
    return (phones.join(known, "prefix", "left_anti")
                  .groupBy("prefix").agg(F.count(F.lit(1)).alias("users")))


# Reference SQL (DuckDB dialect) over the input tables: profile phones per
# prefix that the prefix lookup does not resolve.
UNKNOWN_PHONE_PREFIXES_SQL = """
SELECT substr(u.phone_number, 1, 7) AS prefix, count(*) AS users
FROM user_info u
WHERE u.phone_number IS NOT NULL AND u.phone_number NOT IN ('NULL', '')
  AND NOT EXISTS (SELECT 1 FROM phone_prefixes p WHERE p.prefix = substr(u.phone_number, 1, 7))
GROUP BY 1
"""


def completed_prefixes(users: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(prefix, city, stored_city, profile_city, votes, users): the prefix lookup with its gaps filled.

    Each profile whose phone starts with seven digits votes for its phone city,
    without outer spaces; the most votes win, ties go to the first city by code
    point.  Only entries without a city (NULL, '' or 'NULL') take the winner.
    """
    city = F.trim("phone_city")
    votes = drop_missing(users.where(F.col("phone_number").rlike("^[0-9]{7}")).select(phone_prefix("phone_number").alias("prefix"), city.alias("city")),
                         "city", (NULL_TEXT, ""))
    best = F.min(F.struct(-F.col("n"), "city"))
    counted = (votes.groupBy("prefix", "city").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("prefix").agg(best["city"].alias("profile_city"), F.max("n").alias("votes"), F.sum("n").alias("users")))
    stored = F.col("stored_city")
    return (prefixes.select("prefix", F.col("city").alias("stored_city")).join(counted, "prefix", "full")
            .select("prefix", F.when(stored.isNull() | stored.isin(NULL_TEXT, ""), F.col("profile_city")).otherwise(stored).alias("city"),
                    "stored_city", "profile_city", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("votes", "users")]))


COMPLETED_PREFIXES_SQL = """
WITH v AS (
  SELECT substr(phone_number, 1, 7) AS prefix, trim(phone_city, ' ') AS city, count(*) AS n
  FROM user_info WHERE regexp_matches(phone_number, '^[0-9]{7}') AND trim(phone_city, ' ') NOT IN ('', 'NULL') GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, city) AS k, sum(n) OVER (PARTITION BY prefix) AS users FROM v)
SELECT coalesce(p.prefix, b.prefix) AS prefix, CASE WHEN p.city NOT IN ('', 'NULL') THEN p.city ELSE b.city END AS city,
       p.city AS stored_city, b.city AS profile_city, coalesce(b.n, 0) AS votes, CAST(coalesce(b.users, 0) AS BIGINT) AS users
FROM phone_prefixes p FULL JOIN (SELECT * FROM b WHERE k = 1) b ON b.prefix = p.prefix
"""
