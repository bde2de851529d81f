"""Fit the weights of the evidence signals to cities that users state themselves.

Every labelled user's cities are stored once with their shares per signal.
All weights to compare are then tried on each user in one pass: first steps of
a tenth over the whole range, then finer steps around the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import CURRENT_WEIGHTS, NULL_TEXT
from tagloom.session import cut_lineage

SIGNALS = ("travel", "ping", "birth")
Vector = tuple[float, float, float]
#: Users scored in one numpy pass, which keeps a task's memory small.
USERS_AT_ONCE = 2000


def labelled_shares(users: DataFrame, shares: dict[str, DataFrame]) -> tuple[DataFrame, int]:
    """Per user with a stated city, its candidate cities; and the number of such users.

    `shares` has (user_id, city, rate) per signal, at weight 1.  The result is
    (phone_city, cities), an array of (city, travel, ping, birth) by city, without blank
    cities.  Its length is bounded by the number of cities.
    """
    labelled = users.where((F.col("phone_city") != "") & (F.col("phone_city") != NULL_TEXT)).select("user_id", "phone_city")
    votes = [shares[s].where(F.col("city") != "").select("user_id", "city", *[
        (F.col("rate") if x == s else F.lit(0.0)).alias(x) for x in SIGNALS]) for s in SIGNALS]
    merged = (votes[0].unionAll(votes[1]).unionAll(votes[2]).groupBy("user_id", "city")
              .agg(*[F.sum(s).alias(s) for s in SIGNALS]))
    lists = merged.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("city", *SIGNALS))).alias("cities"))
    return lists.join(labelled, "user_id").select("phone_city", "cities"), labelled.count()


def _count_hits(weights: Sequence[Vector]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    table = np.array(weights, float).T

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(len(weights), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, USERS_AT_ONCE):
                users = batch.slice(at, USERS_AT_ONCE)
                sizes = pc.list_value_length(users.column("cities")).to_numpy()
                starts, cities = np.cumsum(sizes) - sizes, users.column("cities").flatten()
                stated = pc.equal(cities.field("city"), users.column("phone_city").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))))
                scores = np.round(np.column_stack([cities.field(s).to_numpy() for s in SIGNALS]) @ table, 9)
                best = np.repeat(np.maximum.reduceat(scores, starts), sizes, axis=0)
                row = np.where(scores == best, np.arange(len(scores))[:, None], len(scores))
                hits += stated.to_numpy(zero_copy_only=False)[np.minimum.reduceat(row, starts)].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(weights)), pa.int32()), pa.array(hits)], names=["k", "hits"])

    return count


def count_agreement(candidates: DataFrame, weights: Sequence[Vector]) -> list[int]:
    """How many users' best city is the stated one, for each of `weights`.

    The best city has the highest score, rounded to 9 places; ties go to the
    first by code point, in which order `candidates` list the cities.
    """
    hits = candidates.select("phone_city", "cities").mapInArrow(_count_hits(weights), "k int, hits long")
    found = {r["k"]: r["hits"] for r in hits.groupBy("k").agg(F.sum("hits").alias("hits")).collect()}
    return [found.get(k, 0) for k in range(len(weights))]


def weight_grid(steps: int, around: Vector | None = None, reach: float = 1.0) -> list[Vector]:
    """All weights in steps of 1 / `steps` that sum to 1, at most `reach` from `around` in each."""
    grid = [(a / steps, b / steps, (steps - a - b) / steps) for a in range(steps + 1) for b in range(steps + 1 - a)]
    return [w for w in grid if around is None or max(abs(x - y) for x, y in zip(w, around, strict=True)) <= reach + 1e-9]


def fit_weights(users: DataFrame, shares: dict[str, DataFrame],
                baseline: Vector = (CURRENT_WEIGHTS.travel, CURRENT_WEIGHTS.ping, CURRENT_WEIGHTS.birth)) -> DataFrame:
    """(signal, weight, agreement, baseline): the weights under which most users get their stated city.

    Agreement is the part of the users with a stated city whose best city is
    exactly that one, 0 without such users.  Among equally good weights those
    nearest to the baseline win.
    """
    spark = users.sparkSession
    candidates, labelled = labelled_shares(users, shares)
    candidates = cut_lineage(candidates)
    total = sum(baseline)
    even = tuple(x / total for x in baseline)

    def best(weights: list[Vector], hits: list[int]) -> tuple[int, Vector]:
        return max(zip(hits, weights, strict=True), key=lambda x: (x[0], -sum((a - b) ** 2 for a, b in zip(x[1], even, strict=True))))

    coarse = [even, *weight_grid(10)]
    today, *hits = count_agreement(candidates, [baseline, *coarse])
    found = best(coarse, hits)
    fine = weight_grid(50, found[1], 0.08)
    reached, weights = best([found[1], *fine], [found[0], *count_agreement(candidates, fine)])
    users_counted = max(1, labelled)
    return spark.createDataFrame([(s, float(w), reached / users_counted, today / users_counted) for s, w in zip(SIGNALS, weights, strict=True)],
                                 "signal string, weight double, agreement double, baseline double")
