"""Guarded publishing: ratio guard, swap, refused swap, failed load, recovery."""

from __future__ import annotations

import uuid

import pytest

from tagloom import jobs
from tagloom.sinks import publish, tables
from tests.conftest import data_dir


def _rows(spark, n):
    return spark.createDataFrame([(str(i), f"c{i % 3}") for i in range(n)], "user_id string, city string")


def _target():
    return f"tags_{uuid.uuid4().hex[:8]}"


def test_first_run_publishes_and_second_run_keeps_rows(spark):
    target = _target()
    a = publish.guarded_publish(_rows(spark, 10), target, 0.25).first()
    assert (a.live_rows, a.staged_rows, a.ratio, a.published) == (0, 10, 1.0, True)
    b = publish.guarded_publish(_rows(spark, 10), target, 0.25).first()
    assert (b.live_rows, b.staged_rows, b.ratio, b.published) == (10, 10, 1.0, True)
    assert spark.table(target).count() == 10
    assert spark.table(publish.staging_name(target)).count() == 10


def test_refused_swap_leaves_live_table_intact(spark):
    target = _target()
    publish.guarded_publish(_rows(spark, 20), target, 0.25)
    a = publish.guarded_publish(_rows(spark, 5), target, 0.25).first()
    assert (a.live_rows, a.staged_rows, a.ratio, a.published) == (20, 5, 0.25, False)
    assert spark.table(target).count() == 20
    assert spark.table(publish.staging_name(target)).count() == 5
    c = publish.guarded_publish(_rows(spark, 3), target, 0.1).first()
    assert c.published and spark.table(target).count() == 3


def test_failed_load_stops_before_any_swap(spark):
    target = _target()
    publish.guarded_publish(_rows(spark, 4), target, 0.1)
    bad = _rows(spark, 4).selectExpr("user_id", "assert_true(user_id = 'never') AS city")
    with pytest.raises(Exception):
        publish.guarded_publish(bad, target, 0.1)
    assert spark.table(target).count() == 4


def test_recovers_from_a_stop_between_renames(spark):
    target = _target()
    publish.guarded_publish(_rows(spark, 6), target, 0.1)
    # Stopped after moving the live table aside: the next run puts it back first.
    tables.rename_table(spark, target, publish.old_name(target))
    assert publish.recover(spark, target) == "restored live table"
    assert spark.table(target).count() == 6
    a = publish.guarded_publish(_rows(spark, 6), target, 0.1).first()
    assert a.live_rows == 6 and a.published


def test_row_count_ratio():
    assert publish.row_count_ratio(0, 5) == 1.0
    assert publish.row_count_ratio(10, 1) == 0.1


def test_never_replaces_a_managed_table(spark):
    name = _target()
    spark.createDataFrame([(1,)], "n int").write.saveAsTable(name)
    with pytest.raises(RuntimeError):
        tables.write_table(_rows(spark, 2), name)
    assert spark.table(name).count() == 1


def test_failed_rename_undoes_earlier_renames(spark, monkeypatch):
    target = _target()
    publish.guarded_publish(_rows(spark, 8), target, 0.1)
    calls = {"n": 0}
    real = publish.rename_table

    def flaky(session, old, new):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("rename refused")
        real(session, old, new)

    monkeypatch.setattr(publish, "rename_table", flaky)
    with pytest.raises(RuntimeError):
        publish.guarded_publish(_rows(spark, 9), target, 0.1)
    monkeypatch.setattr(publish, "rename_table", real)
    assert spark.table(target).count() == 8
    assert not tables.table_exists(spark, publish.old_name(target))
    assert spark.table(publish.staging_name(target)).count() == 9


def test_every_decision_is_audited(spark):
    target = _target()
    publish.guarded_publish(_rows(spark, 20), target, 0.25)
    publish.guarded_publish(_rows(spark, 2), target, 0.25)
    history = spark.table(publish.AUDIT_TABLE).where(f"target = '{target}'").orderBy("published_at", "live_rows")
    assert [(r["live_rows"], r["staged_rows"], r["published"]) for r in history.collect()] == \
        [(0, 20, True), (20, 2, False)]


def test_a_period_that_is_not_stored_is_refused(spark):
    found = jobs.publish_stored_period(spark, data_dir("sf0.001"), "190001", "refused_period")
    assert found.columns == ["user_id", "active_city", "resident_city"] and found.isEmpty()
    assert not tables.table_exists(spark, "refused_period")


def test_another_period_and_target_can_be_published(spark):
    stored = spark.read.parquet(data_dir("sf0.001") + "/resident_city_snapshots.parquet")
    other = stored.where("period <> '202611'").agg({"period": "max"}).first()[0]
    found = jobs.publish_stored_period(spark, data_dir("sf0.001"), other, "earlier_period")
    assert found.count() == stored.where(stored.period == other).count() == spark.table("earlier_period").count()
