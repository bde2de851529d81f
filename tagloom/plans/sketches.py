"""Approximate counts with mergeable sketches, for daily runs over all pings.

Distinct users per city use HyperLogLog sketches kept per (city, day):
a day's sketches are built once and any range of days is answered by a
union, so a daily run only sketches the new day.  Quantiles of per-user
travel counts use Spark's distributed percentile digest, and the most
pinged cities a frequent-items sketch.  Each is a single aggregation
whose per-task memory is bounded by the sketch size, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^14 registers give a relative
# standard error of about 0.8%.
HLL_LG_K = 14
# Rank accuracy of the percentile digest: error about 1/accuracy.
PERCENTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch: count error about 3.5/size of N.
TOP_ITEMS_TRACKED = 10_000


def daily_user_sketches(pings: DataFrame) -> DataFrame:
    """(city, event_date, users_sketch): one HyperLogLog sketch per city and day."""
    return pings.groupBy("city", "event_date").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("users_sketch"))


def users_per_city(sketches: DataFrame) -> DataFrame:
    """(city, users_est): distinct users per city over all days of `sketches`."""
    return sketches.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("users_est"))


def count_quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """(q, value): approximate quantiles of a bigint column, one row per q."""
    est = values.agg(F.percentile_approx(column, list(qs), PERCENTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("bigint").alias("value"))


def top_items(df: DataFrame, column: str, k: int = 20, out: str = "est") -> DataFrame:
    """(column, out): the k most frequent non-blank values and their estimated counts."""
    kept = df.where(F.col(column).isNotNull() & (F.col(column) != ""))
    top = kept.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {TOP_ITEMS_TRACKED})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("bigint").alias(out))


def closed_day_sketches(pings: DataFrame, stored: DataFrame | None, run_date: dt.date) -> DataFrame:
    """Sketches of the arrival days before `run_date` that `stored` does not have yet.

    Pings are filed by arrival day (`event_date`), so a day that is over gets
    no more rows and its sketches are final.  A day that is still open, or
    wrongly dated ahead, is never stored.
    """
    closed = pings.where(F.col("event_date") < F.lit(run_date))
    if stored is not None:
        closed = closed.join(stored.select("event_date").distinct(), "event_date", "left_anti")
    return daily_user_sketches(closed)


def open_day_sketches(pings: DataFrame, run_date: dt.date) -> DataFrame:
    """Sketches of the days from `run_date` on, as far as their pings have arrived."""
    return daily_user_sketches(pings.where(F.col("event_date") >= F.lit(run_date)))
