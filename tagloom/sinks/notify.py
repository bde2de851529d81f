"""Delivery of alert rows to the on-call notification channel.

Alerts are written as JSON lines into a fresh folder of the outbox under
the session's output folder; the channel's sender picks up each folder
once.  Writing is part of the Spark job, so no alert passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.sinks.tables import fresh_folder


def deliver(alerts: DataFrame, channel: str = "oncall") -> str:
    """Write the alert rows for `channel`; returns the folder written."""
    folder = fresh_folder(alerts.sparkSession, f"alerts.{channel}")
    alerts.write.mode("errorifexists").json(folder)
    return folder
