"""Named constants and presets shared by the jobs.

Values that define the tags (status codes, weights, labels, thresholds)
live here so that every job and report uses one definition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Order status codes meaning a ticket exists: issued, used, itinerary
# mailed, and the four changed/upgraded states.
TICKETED_STATUSES = ("5", "52", "53", "71", "73", "74", "75")

# Label given to a blank (NULL or '') city in the weekly model: "unknown".
UNKNOWN_CITY = "未知"

# The text that stands for a missing value in the source systems.
NULL_TEXT = "NULL"

# Travel-frequency tiers: a user's own segment count n is labelled by the
# first edge it is strictly below, else the last label.
# low (< 5), regular (< 15), high (< 25), very high.
TIER_EDGES = (5, 15, 25)
TIER_LABELS = ("低频", "普通", "高频", "超高频")

# Histogram of per-user travel counts: width 5 up to 30, width 10 up to
# 100, then everything from 100 up.
HISTOGRAM_EDGES = (5, 10, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90, 100)
HISTOGRAM_LABELS = tuple(
    f"{lo}~{hi}" for lo, hi in zip((0,) + HISTOGRAM_EDGES[:-1], HISTOGRAM_EDGES)
) + ("gt100",)

# Area labels of the airport workbook's sheets 0-4: Australia/New Zealand,
# Europe/Americas, Southeast Asia, Japan/Korea, Middle East.
AIRPORT_SHEET_AREAS = ("澳新", "欧美", "东南亚", "日韩", "中东")

# Fallbacks of the typed loader when a value is NULL or does not parse.
COERCE_FALLBACKS = {
    "string": "",
    "int": -111111111,
    "bigint": -111111111,
    "double": -111111111.0,
    "boolean": False,
    "timestamp": _dt.datetime(1976, 7, 1, 7, 55, 14),
}

# Fallbacks of the visit-dump reader for a bad time and a bad flag.
DUMP_TIME_FALLBACK = _dt.datetime(1976, 7, 1, 5, 56, 20)
DUMP_FLAG_FALLBACK = -1

# Minimum staged/live row ratio for publishing each tag table.
PUBLISH_MIN_RATIO = 0.1
RESIDENT_PUBLISH_MIN_RATIO = 0.25

# Marker of an error line in the ETL logs.
LOG_ERROR_PATTERN = "error_msg"


@dataclass(frozen=True)
class Weights:
    """Weights of the four resident-city signals of a model variant."""

    phone: float
    travel: float
    ping: float
    birth: float


# The weekly ("current") model and the travel-heavy / draft variant.
CURRENT_WEIGHTS = Weights(phone=0.2, travel=0.25, ping=0.5, birth=0.05)
TRAVEL_HEAVY_WEIGHTS = Weights(phone=0.1, travel=0.6, ping=0.2, birth=0.1)

# The legacy model: unit weights except pings (share of city-days, 0.5)
# and invoice addresses (1.2).
LEGACY_ACTIVE_DAY_WEIGHT = 0.5
LEGACY_INVOICE_WEIGHT = 1.2
OFF_TRIP_WEIGHT = 0.5


@dataclass(frozen=True)
class RunDates:
    """The dates a run is pinned to; one value per run for every step."""

    as_of: _dt.date = _dt.date(2026, 12, 1)
    order_since: _dt.date = _dt.date(2025, 12, 1)
    ping_since: _dt.date = _dt.date(2025, 12, 1)
    period: str = "202612"
    monitor_as_of: _dt.datetime = _dt.datetime(2026, 12, 1, 6, 0, 0)


DEFAULT_RUN = RunDates()


def months_before(day: _dt.date, months: int) -> _dt.date:
    """Calendar months back from `day`, clamped to the target month's end."""
    y, m = divmod(day.year * 12 + (day.month - 1) - months, 12)
    m += 1
    nxt = _dt.date(y + (m // 12), (m % 12) + 1, 1)
    last = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(day.day, last))
