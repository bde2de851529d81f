"""Physical plans of the models: JVM-only expressions, equi-joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from tagloom import jobs
from tests.conftest import data_dir

MODELS = ["resident_city_weekly", "travel_heavy_ranking", "legacy_city_ranking_fallback",
          "off_trip_evidence", "flag_trip_pings", "own_order_details", "travel_frequency_tier",
          "match_invoice_region", "id_card_region_city", "abroad_legs_by_area", "active_day_evidence"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", MODELS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_date_bounds_and_statuses_reach_the_scans(spark):
    plan = _plan(jobs.travel_frequency_tier(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(dt,2023-12-01)" in plan
    assert "In(status, [5,52,53,71,73,74,75])" in plan
    pings = _plan(jobs.ping_evidence(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_date,2025-12-01)" in pings
    assert "ReadSchema: struct<user_id:string,city:string,event_date:date>" in pings
