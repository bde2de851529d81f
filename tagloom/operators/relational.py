"""Filters, joins, shares, rankings and reshaping shared by the models.

Conventions: an evidence relation has columns (user_id, city, rate).
Joins keep an equality key so Spark can hash- or sort-merge them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.config import NULL_TEXT, TICKETED_STATUSES, UNKNOWN_CITY

# ---------------------------------------------------------------- filters

def ticketed_orders(orders: DataFrame, statuses: Sequence[str] = TICKETED_STATUSES) -> DataFrame:
    """Orders whose status text is exactly one of `statuses` (no trimming)."""
    return orders.where(F.col("status").isin(list(statuses)))


def status_audit(orders: DataFrame, statuses: Sequence[str] = TICKETED_STATUSES) -> DataFrame:
    """(status, orders, ticketed, ticketed_if_trimmed) per stored status text.

    `ticketed` is the exact-text test the jobs use; `ticketed_if_trimmed`
    marks spellings that would pass after trimming spaces (such as ' 5'),
    which the exact test leaves out.  NULL is its own row.
    """
    codes = list(statuses)
    exact = F.coalesce(F.col("status").isin(codes), F.lit(False))
    trimmed = F.coalesce(F.trim(F.col("status")).isin(codes), F.lit(False))
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
                  .select("status", "orders", exact.alias("ticketed"), (trimmed & ~exact).alias("ticketed_if_trimmed")))


ORDER_STATUS_AUDIT_SQL = """
SELECT status, count(*) AS orders,
       coalesce(status IN ('5','52','53','71','73','74','75'), false) AS ticketed,
       coalesce(trim(status) IN ('5','52','53','71','73','74','75'), false)
         AND NOT coalesce(status IN ('5','52','53','71','73','74','75'), false) AS ticketed_if_trimmed
FROM air_orders GROUP BY status
"""


def since(df: DataFrame, column: str, start) -> DataFrame:
    """Inclusive lower bound on a date or time column; no upper bound."""
    return df.where(F.col(column) >= F.lit(start))


def drop_missing(df: DataFrame, column: str, tokens: Iterable[str] = (NULL_TEXT,)) -> DataFrame:
    """Drop SQL NULL and the given missing-value spellings."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(tokens)))


def label_unknown(col: str | Column, label: str = UNKNOWN_CITY) -> Column:
    """Map NULL and '' to `label`; the text 'NULL' is left alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(c)


# ------------------------------------------------------------------ joins

def order_segments(orders: DataFrame, segments: DataFrame, same_day: bool = True) -> DataFrame:
    """Segments with their order's user, phone and address.

    `same_day` also requires the segment's dt to equal the order's, which
    drops segments filed on another day.  The result's dt is the order's.
    """
    o = orders.select("order_id", "user_id", "contact_phone", "invoice_address", "dt")
    s = segments.drop("dt") if not same_day else segments
    keys = ["order_id", "dt"] if same_day else ["order_id"]
    return o.join(s, keys, "inner")


def document_keys(users: DataFrame) -> DataFrame:
    """(user_id, doc): each user's distinct non-NULL ID card and passport."""
    docs = F.array_distinct(F.filter(F.array("id_card", "passport"), lambda x: x.isNotNull()))
    return users.select("user_id", F.explode(docs).alias("doc"))


def own_segments(order_segs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep legs the booker flew: passenger_uid equals the booker's ID card or passport.

    The match is an equi-join on (user_id, passenger_uid) against each
    user's distinct documents, so a leg matching both documents appears
    once and NULL never matches.  Keying on the pair rather than on the
    booker alone spreads a heavy booker's legs over many partitions.
    """
    docs = document_keys(users).withColumnRenamed("doc", "passenger_uid")
    return order_segs.join(docs, ["user_id", "passenger_uid"], "inner")


def own_legs(users: DataFrame, orders: DataFrame, segments: DataFrame, order_since=None,
             same_day: bool = True, segment_since=None) -> DataFrame:
    """Ticketed orders (optionally since a date) joined to their own legs."""
    o = ticketed_orders(orders)
    if order_since is not None:
        o = since(o, "dt", order_since)
    s = segments
    if segment_since is not None:
        s = since(s, "dt", segment_since)
    return own_segments(order_segments(o, s, same_day), users)


HEAVY_SHARE = 1000
SPREAD_SLOTS = 32


def heavy_values(df: DataFrame, column: str, share: int = HEAVY_SHARE) -> list:
    """Values of `column` that hold more than 1 / `share` of the rows each; so at most `share` values."""
    limit = df.count() / share
    return [r[0] for r in df.groupBy(column).count().where(F.col("count") > limit).where(F.col(column).isNotNull()).select(column).collect()]


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], heavy_key: str, heavy: Sequence,
                     by: str, slots: int = SPREAD_SLOTS) -> DataFrame:
    """A left join in which each `heavy` value of `heavy_key` fills `slots` groups instead of one.

    Left rows of such a value go to a slot by the hash of column `by`; the
    right rows of these few values are repeated for every slot.
    """
    if not heavy:
        return left.join(right, list(keys), "left")
    chosen = F.col(heavy_key).isin(list(heavy))
    left = left.withColumn("_slot", F.when(chosen, F.pmod(F.xxhash64(by), F.lit(slots)).cast("int")).otherwise(0))
    every = F.when(chosen, F.sequence(F.lit(0), F.lit(slots - 1))).otherwise(F.array(F.lit(0)))
    return left.join(right.withColumn("_slot", F.explode(every)), [*keys, "_slot"], "left").drop("_slot")


def exclude_matched(texts: DataFrame, matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `texts` whose `keys` do not appear in `matched` (an anti-join)."""
    return texts.join(matched.select(*keys).distinct(), list(keys), "left_anti")


def restrict_to_missing(evidence: DataFrame, users: DataFrame, column: str) -> DataFrame:
    """Evidence of users whose `column` is SQL NULL."""
    return evidence.join(users.where(F.col(column).isNull()).select("user_id"), "user_id", "left_semi")


# ------------------------------------------------------- shares and ranks

def share_of_total(df: DataFrame, entity: str | Sequence[str], value: str, out: str = "share") -> DataFrame:
    """value / sum(value) over the entity."""
    keys = [entity] if isinstance(entity, str) else list(entity)
    return df.withColumn(out, F.col(value) / F.sum(value).over(Window.partitionBy(*keys)))


def count_share(df: DataFrame, entity: str, item: str, out: str = "share") -> DataFrame:
    """(entity, item, share): each item's row count over the entity's rows.

    Counts are aggregated before the window, so a heavy entity reaches the
    window as one row per item, not one per input row.  NULL is a group.
    """
    counts = df.groupBy(entity, item).agg(F.count(F.lit(1)).alias("_n"))
    return share_of_total(counts, entity, "_n", out).drop("_n")


def filtered_share(df: DataFrame, entity: str, item: str, keep: Column, out: str = "share") -> DataFrame:
    """(entity, item, share): an item's kept rows over ALL of the entity's rows.

    Items with no kept row give no row, so shares may sum below 1.  Rows
    are counted per (entity, item) before the window over the entity.
    """
    counts = df.groupBy(entity, item).agg(
        F.count(F.when(keep, 1)).alias("_kept"), F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(entity))
    return (counts.withColumn(out, F.col("_kept") / total)
                  .where(F.col("_kept") > 0).drop("_kept", "_n"))


def city_order(score: str = "score", city: str = "city", nulls_last: bool = True) -> list[Column]:
    """Ranking order: score rounded to 9 places descending, then city ascending."""
    c = F.col(city).asc_nulls_last() if nulls_last else F.col(city).asc_nulls_first()
    return [F.round(F.col(score), 9).desc(), c]


def rank_within(df: DataFrame, entity: str = "user_id", score: str = "score",
                out: str = "rk", city: str = "city") -> DataFrame:
    """Number an entity's rows 1..n in ranking order."""
    w = Window.partitionBy(entity).orderBy(*city_order(score, city))
    return df.withColumn(out, F.row_number().over(w))


def top_k(df: DataFrame, entity: str = "user_id", score: str = "score", k: int = 4,
          out: str = "rk") -> DataFrame:
    return rank_within(df, entity, score, out).where(F.col(out) <= k)


def limit_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """A repeatable sample: the first `n` rows in `order`."""
    return df.orderBy(*order).limit(n)


# Reference SQL (DuckDB dialect) of the packaged sample: the 100 orders
# with the smallest order_id.
SAMPLE_ROWS_SQL = "SELECT * FROM air_orders ORDER BY order_id LIMIT 100"


def bucket_histogram(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str],
                     out: str = "count") -> DataFrame:
    """(bucket, count): rows per half-open bucket; empty buckets are absent."""
    from tagloom.functions.columns import bucketize
    return df.groupBy(bucketize(column, edges, labels).alias("bucket")).agg(F.count(F.lit(1)).alias(out))


def union_evidence(*signals: DataFrame) -> DataFrame:
    """UNION ALL of evidence relations, rate widened to double."""
    cols = [F.col("user_id"), F.col("city"), F.col("rate").cast("double").alias("rate")]
    out = signals[0].select(*cols)
    for s in signals[1:]:
        out = out.unionByName(s.select(*cols))
    return out


def unpivot_endpoints(legs: DataFrame) -> DataFrame:
    """Two rows per leg, (user_id, city) of origin and destination; NULLs kept."""
    return legs.select("user_id", F.explode(F.array("dep_city", "arr_city")).alias("city"))


def nonnull_endpoints(legs: DataFrame) -> DataFrame:
    """A leg's non-NULL endpoints; a leg with both endpoints NULL gives one ''."""
    ends = F.filter(F.array("dep_city", "arr_city"), lambda x: x.isNotNull())
    ends = F.when(F.size(ends) == 0, F.array(F.lit(""))).otherwise(ends)
    return legs.select("user_id", F.explode(ends).alias("city"))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
