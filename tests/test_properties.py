"""Properties of the weekly model over a generated folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.config import CURRENT_WEIGHTS, DEFAULT_RUN, UNKNOWN_CITY
from tagloom.operators.relational import count_share
from tagloom.plans import residence
from tagloom.sources.tables import Inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    t = Inputs(spark, data_dir("sf0.01"))
    return t.users(), t.orders(), t.segments(), t.pings(), t.phone_prefixes()


def _signals(inputs, shuffle=None):
    users, orders, segments, pings, prefixes = inputs
    if shuffle:
        users, orders, segments, pings = (df.repartition(shuffle) for df in (users, orders, segments, pings))
    return residence.weekly_signals(users, orders, segments, pings, prefixes,
                                    DEFAULT_RUN.order_since, DEFAULT_RUN.ping_since)


def test_shares_sum_to_one_per_entity(inputs):
    pings = inputs[3]
    shares = count_share(pings, "user_id", "city")
    worst = shares.groupBy("user_id").agg(F.abs(F.sum("share") - 1).alias("err")).agg(F.max("err")).first()[0]
    assert worst < 1e-9


def test_no_signal_exceeds_its_weight(inputs):
    signals = _signals(inputs)
    for kind in residence.SIGNAL_ORDER:
        weight = getattr(CURRENT_WEIGHTS, kind)
        top = signals[kind].groupBy("user_id").agg(F.sum("rate").alias("r")).agg(F.max("r")).first()[0]
        assert top <= weight + 1e-9, kind


def test_resident_city_leads_active_cities(inputs):
    result = residence.resident_city(_signals(inputs))
    cities = F.split("active_city", ",", -1)
    bad = result.where(
        (F.get(cities, 0) != F.col("resident_city"))
        | (F.size(F.array_distinct(cities)) != F.size(cities))
        | (F.size(cities) > 4)
        | ((F.col("resident_city") == UNKNOWN_CITY) & (F.size(cities) > 1)))
    assert bad.count() == 0


def test_result_does_not_depend_on_partitioning(inputs):
    cols = ["user_id", "active_city", "resident_city"]
    a = residence.resident_city(_signals(inputs)).select(*cols)
    b = residence.resident_city(_signals(inputs, shuffle=13)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
