"""Runnable jobs: each takes (spark, input_folder) and returns a DataFrame.

These wire the models to the input tables.  Jobs with dates take them as
`run`, by default `tagloom.config.DEFAULT_RUN`.  Jobs that publish or save results write
under the session's output folder (`tagloom.session.output_root`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.config import (
    CURRENT_WEIGHTS,
    DEFAULT_RUN,
    PUBLISH_MIN_RATIO,
    RESIDENT_PUBLISH_MIN_RATIO,
    TRAVEL_HEAVY_WEIGHTS,
    RunDates,
    months_before,
)
from tagloom.operators import evidence as ev
from tagloom.operators import relational as rel
from tagloom.operators import trips
from tagloom.plans import exports, homes, lookups, monitoring, residence, sketches, travel, visits, weight_fit
from tagloom.sinks import notify, publish, tables
from tagloom.sinks import text as text_sink
from tagloom.sources import tables as src
from tagloom.session import cut_lineage, run_folder
from tagloom.sources.tables import Inputs
from tagloom.streaming import io as stream_io
from tagloom.streaming import pipelines as streams


# ------------------------------------------------------------ travel tags

def own_order_counts(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Own segments per order over 36 months, and every in-window segment of those orders."""
    t = Inputs(spark, folder)
    return travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)


def own_order_details(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Own segments per order over 36 months, and every in-window segment of those orders."""
    t = Inputs(spark, folder)
    counts = travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)
    return travel.own_order_details(counts, t.segments(), run.as_of)


def travel_frequency_tier(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Tier per user (low under 5, regular under 15, high under 25, very high) over 12 or 36
    months.
    """
    t = Inputs(spark, folder)
    counts = travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)
    return travel.travel_frequency(counts, run.as_of, 12)


def travel_frequency_tier_36m(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Tier per user (low under 5, regular under 15, high under 25, very high) over 12 or 36
    months.
    """
    t = Inputs(spark, folder)
    counts = travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)
    return travel.travel_frequency(counts, run.as_of, 36)


# ------------------------------------------------- evidence and rankings

def _weekly_inputs(spark, folder):
    t = Inputs(spark, folder)
    return t.users(), t.orders(), t.segments(), t.pings(), t.phone_prefixes()


def own_segments(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Legs of ticketed orders since the order date, filed on the order's day, that the booker flew
    (passenger is the booker's ID card or passport).
    """
    users, orders, segments, _, _ = _weekly_inputs(spark, folder)
    own = residence.weekly_own_legs(users, orders, segments, run.order_since)
    return own.select("user_id", "order_id", "passenger_uid", "contact_phone", "invoice_address",
                      "dep_city", "arr_city", "dep_time", "dt")


def ticketed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status means a ticket was issued, used, mailed or changed."""
    return rel.ticketed_orders(Inputs(spark, folder).orders())


def order_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per stored status text, marking spellings the exact ticket test misses."""
    return rel.status_audit(Inputs(spark, folder).read(src.ORDERS, ["status"]))


def _weekly(spark, folder, weights=CURRENT_WEIGHTS, shared=True, run: RunDates = DEFAULT_RUN):
    """The model's signals.  With `shared`, own legs are found once and
    written under the output folder for all signals to read; a job that
    reads a single signal skips that write."""
    users, orders, segments, pings, prefixes = _weekly_inputs(spark, folder)
    keep = cut_lineage if shared else None
    if weights is CURRENT_WEIGHTS:
        return residence.weekly_signals(users, orders, segments, pings, prefixes,
                                        run.order_since, run.ping_since, weights, keep=keep)
    return residence.travel_heavy_signals(users, orders, segments, pings, prefixes,
                                          run.order_since, run.ping_since, weights, keep=keep)


def phone_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Phone signal: share of a user's phone votes (profile phone plus one per own leg) resolving
    to each city, times 0.2.
    """
    return _weekly(spark, folder, shared=False, run=run)["phone"]


def contact_phone_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Contact-phone signal of the travel-heavy model, times 0.1."""
    return _weekly(spark, folder, TRAVEL_HEAVY_WEIGHTS, shared=False, run=run)["phone"]


def travel_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """A city's share of the user's own-leg endpoints, times 0.25."""
    return _weekly(spark, folder, shared=False, run=run)["travel"]


def ping_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """A city's share of the user's pings since the ping date, times 0.5."""
    return ev.ping_evidence(Inputs(spark, folder).pings(), run.ping_since)


def unknown_phone_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile phones per prefix that the prefix lookup cannot resolve."""
    t = Inputs(spark, folder)
    return ev.unknown_prefixes(t.read(src.USERS, ["phone_number"]), t.phone_prefixes())


def phone_prefix_completion(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix lookup with its gaps filled from the users' profiles, written as a table."""
    t = Inputs(spark, folder)
    return tables.write_table(ev.completed_prefixes(t.read(src.USERS, ["phone_number", "phone_city"]), t.phone_prefixes()), "completed_phone_prefixes")


def birth_city_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """A constant 0.05 vote for every user's birth city, so every user gets a result."""
    return ev.birth_city_evidence(Inputs(spark, folder).users())


def profile_city_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """A vote of 1 for the profile phone city."""
    return ev.profile_city_evidence(Inputs(spark, folder).users())


def _legacy(spark, folder, invoice_fallback=False, shared=True, run: RunDates = DEFAULT_RUN):
    users, orders, segments, pings, prefixes = _weekly_inputs(spark, folder)
    return residence.legacy_signals(users, orders, segments, pings, prefixes, run.ping_since,
                                    invoice_fallback, keep=cut_lineage if shared else None)


def fallback_phone_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Contact-phone shares at weight 1, only for users without a profile phone city."""
    return _legacy(spark, folder, shared=False, run=run)["fallback_phone"]


def legacy_travel_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Travel shares at weight 1 over all history; NULL endpoints leave the denominator."""
    return _legacy(spark, folder, shared=False, run=run)["travel"]


def active_day_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """A city's share of the user's distinct city-days, times 0.5."""
    return ev.active_day_evidence(Inputs(spark, folder).pings(), run.ping_since)


def distinct_city_days(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Distinct (user, city, day) of the kept pings."""
    return ev.distinct_city_days(Inputs(spark, folder).pings(), run.ping_since)


def invoice_address_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice address's share of the user's addressed own legs."""
    users, orders, segments, _, _ = _weekly_inputs(spark, folder)
    return ev.invoice_address_share(residence.legacy_own_legs(users, orders, segments))


def invoice_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Address shares credited, times 1.2, to the phone city the address names; the fallback also
    credits travelled cities it names.
    """
    return _legacy(spark, folder, run=run)["invoice"]


def invoice_evidence_fallback(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Address shares credited, times 1.2, to the phone city the address names; the fallback also
    credits travelled cities it names.
    """
    return _legacy(spark, folder, invoice_fallback=True, run=run)["invoice"]


def phone_travel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile phone city beside travelled-city shares."""
    users, orders, segments, _, _ = _weekly_inputs(spark, folder)
    travel_rates = ev.legacy_travel_evidence(residence.legacy_own_legs(users, orders, segments))
    return residence.phone_travel_profile(users, travel_rates)


def current_city_ranking(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Every ranked city per user under the weekly weights; blanks merge into the unknown city,
    scored 0.
    """
    return residence.current_ranking(_weekly(spark, folder, run=run))


def travel_heavy_ranking(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """All ranks under the travel-heavy weights (contact phones 0.1, travel 0.6, pings 0.2, birth
    0.1).
    """
    return residence.ranked_cities(_weekly(spark, folder, TRAVEL_HEAVY_WEIGHTS, run=run))


def user_signal_trace(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Each signal's rate per (user, city) side by side with total and rank."""
    return residence.signal_trace(_weekly(spark, folder, TRAVEL_HEAVY_WEIGHTS, run=run))


def evidence_row_counts(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Row counts of the weekly job's intermediates."""
    users, orders, segments, pings, prefixes = _weekly_inputs(spark, folder)
    own = cut_lineage(residence.weekly_own_legs(users, orders, segments, run.order_since)
                      .select(*residence.LEG_COLUMNS))
    signals = residence.weekly_signals(users, orders, segments, pings, prefixes,
                                       run.order_since, run.ping_since, own=own)
    return residence.evidence_row_counts(own, signals)


def evidence_coverage(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Users per combination of evidence kinds."""
    return residence.evidence_coverage(_weekly(spark, folder, run=run))


def _weekly_result(spark, folder, run: RunDates = DEFAULT_RUN):
    return residence.resident_city(_weekly(spark, folder, run=run))


def resident_city_counts(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Residents and active users per city."""
    return residence.resident_city_counts(_weekly_result(spark, folder, run=run))


def _tiers(spark, folder, run: RunDates = DEFAULT_RUN):
    t = Inputs(spark, folder)
    counts = travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)
    return travel.travel_frequency(counts, run.as_of, 12)


def tier_by_resident_city(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Resident city against tier, and the combined tag row per user."""
    return residence.tier_by_resident_city(_weekly_result(spark, folder, run=run), _tiers(spark, folder, run=run))


def legacy_city_ranking(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The legacy scored ranking; writes it and its winners as tables."""
    ranking = tables.write_table(residence.legacy_ranking(_legacy(spark, folder, run=run)),
                                 "legacy_city_ranking")
    tables.write_table(residence.legacy_winners(ranking), "legacy_resident_winners")
    return ranking


def legacy_city_ranking_fallback(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The legacy scored ranking (written with its winners) and the winning city per user."""
    return residence.legacy_ranking(_legacy(spark, folder, invoice_fallback=True, run=run))


def legacy_resident_winners(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The legacy model's winner per user, written as its own table."""
    ranking = residence.legacy_ranking(_legacy(spark, folder, run=run))
    return tables.write_table(residence.legacy_winners(ranking), "legacy_resident_winners")


def run_resident_city_weekly(spark: SparkSession, folder: str, order_since, ping_since,
                             period: str) -> DataFrame:
    """The weekly job with its arguments: result stored as the snapshot of `period`.

    A rerun of a period replaces that period only; other periods stay.
    """
    users, orders, segments, pings, prefixes = _weekly_inputs(spark, folder)
    signals = residence.weekly_signals(users, orders, segments, pings, prefixes, order_since, ping_since,
                                       keep=cut_lineage)
    stored = tables.write_snapshot(residence.resident_city(signals), SNAPSHOTS, period)
    return stored.drop("period")


def resident_city_weekly(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The weekly result: resident city and up to four active cities per user, stored as the
    period's snapshot.
    """
    return run_resident_city_weekly(spark, folder, run.order_since, run.ping_since, run.period)


SNAPSHOTS = "resident_city_snapshots"


def resident_city_changes(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """Resident city of a stored period against the stored period before it, per user.

    The period defaults to the newest one.  Snapshots are only read; without
    an earlier one there is nothing to compare, which raises an error.
    """
    snapshots = Inputs(spark, folder).read(SNAPSHOTS, ["user_id", "period", "resident_city"])
    periods = sorted(r.period for r in snapshots.where("period IS NOT NULL").select("period").distinct().collect())
    period = period or (periods[-1] if periods else None)
    earlier = [p for p in periods if period and p < period]
    if period not in periods or not earlier:
        raise ValueError(f"no two stored periods up to {period}: {periods}")
    return residence.resident_changes(snapshots, period, earlier[-1])


def resident_city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's stays, from the stored periods: where they lived and from when to when."""
    snapshots = Inputs(spark, folder).read(SNAPSHOTS, ["user_id", "period", "resident_city"])
    return tables.write_table(residence.city_history(snapshots), "resident_city_history")


def run_resident_city_backfill(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """The weekly result as of each month's first day from `first` to `last`.

    Stored beside the periods of the weekly job; a rerun replaces only the periods it covers.
    """
    periods = [day.strftime("%Y%m") for day in travel.month_starts(first, last)]
    return tables.write_snapshots(homes.resident_backfill(*_weekly_inputs(spark, folder), first, last, keep=cut_lineage), SNAPSHOTS, periods)


def resident_city_backfill(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The resident cities that runs of the last 11 months and this one would have stored."""
    return run_resident_city_backfill(spark, folder, months_before(run.as_of, 11), run.as_of)


def destinations_by_home_city(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Where the residents of each city fly, by the home they had in the month of the booking."""
    snapshots = Inputs(spark, folder).read(SNAPSHOTS, ["user_id", "period", "resident_city"])
    return homes.destinations_by_home(own_segments(spark, folder, run), snapshots)


def resident_city_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often users are seen in their stored resident city in the month after the period."""
    t = Inputs(spark, folder)
    return homes.resident_accuracy(t.read(SNAPSHOTS), t.read(src.PINGS, ["user_id", "city", "event_time"]))


def evidence_weight_fit(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Weights of travel, pings and birth city that best find the users' profile phone cities."""
    users, orders, segments, pings, _ = _weekly_inputs(spark, folder)
    own = residence.weekly_own_legs(users, orders, segments, run.order_since)
    return weight_fit.fit_weights(users, {
        "travel": ev.travel_evidence(own, 1.0), "ping": ev.ping_evidence(pings, run.ping_since, 1.0),
        "birth": ev.birth_city_evidence(users, 1.0)})


def user_profile_tags(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Resident city, active cities and travel tier per user, written as the tag table."""
    tags = residence.profile_tags(_weekly_result(spark, folder, run=run), _tiers(spark, folder, run=run))
    return tables.write_table(tags, "user_profile_tags")


def draft_ranking_append(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The travel-heavy ranking with the looser order window, appended to the ranking history under
    its period.
    """
    users, orders, segments, pings, prefixes = _weekly_inputs(spark, folder)
    signals = residence.travel_heavy_signals(users, orders, segments, pings, prefixes,
                                             run.order_since, run.ping_since, same_day=False,
                                             keep=cut_lineage)
    ranking = cut_lineage(residence.ranked_cities(signals).withColumn("period", F.lit(run.period)))
    tables.append_table(ranking, "resident_city_draft_history")
    return ranking


def run_travel_frequency_monthly(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """The monthly job with one `as_of` for every step.

    Own-segment counts are computed once and stored; the details and the
    tier table are derived from the stored counts, and the tier table is
    replaced as a whole.
    """
    t = Inputs(spark, folder)
    counts = tables.write_table(travel.own_order_counts(t.users(), t.orders(), t.segments(), as_of),
                                "own_order_counts")
    tables.write_table(travel.own_order_details(counts, t.segments(), as_of), "own_order_details")
    return tables.write_table(travel.travel_frequency(counts, as_of, 12), "travel_frequency_tier")


def travel_frequency_monthly(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The monthly job: counts and details stored, tier table replaced."""
    return run_travel_frequency_monthly(spark, folder, run.as_of)


def run_travel_tier_backfill(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    """Monthly travel tiers for the runs on each month's first day from `first` to `last`.

    Stored as one snapshot per period; a rerun replaces only the periods it covers.
    """
    t = Inputs(spark, folder)
    tiers = travel.tier_backfill(t.users(), t.orders(), t.segments(), first, last)
    periods = [day.strftime("%Y%m") for day in travel.month_starts(first, last)]
    return tables.write_snapshots(tiers, "travel_tier_snapshots", periods)


def travel_tier_backfill(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The travel tiers that the monthly runs of the last 27 months and this one would have stored."""
    return run_travel_tier_backfill(spark, folder, months_before(run.as_of, 27), run.as_of)


def segment_ownership_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Segments per month and reason why they do or don't count as the booker's own."""
    t = Inputs(spark, folder)
    return travel.ownership_audit(t.users(), t.orders(), t.segments())


# ------------------------------------------------------- visits and trips

def collapse_repeats(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Pings reduced to visits: a ping is kept when its city differs from the user's previous ping.
    """
    return visits.visits(Inputs(spark, folder).pings(), run.ping_since)


def flag_trip_pings(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Each ping flagged when a booked ticket explains it (origin before departure plus an hour,
    destination after departure).
    """
    t = Inputs(spark, folder)
    return visits.flagged_pings(t.pings(), t.orders(), t.segments(), run.ping_since)


def _flagged_visits(spark, folder, own_only=False, run: RunDates = DEFAULT_RUN):
    t = Inputs(spark, folder)
    return visits.flagged_visits(t.pings(), t.orders(), t.segments(), run.ping_since,
                                 t.users() if own_only else None)


def visit_flags_dump(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Flagged visits, also saved as bracketed text lines (the dump table)."""
    rows = cut_lineage(_flagged_visits(spark, folder, run=run))
    lines = text_sink.row_dump_lines(rows)
    tables.write_table(lines, "visit_flags_dump", fmt="text")
    return rows


def off_trip_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """A city's share of the user's visits that no booked trip explains, times 0.5."""
    return trips.off_trip_evidence(_flagged_visits(spark, folder, run=run))


def off_trip_evidence_own_tickets(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The same share, with only the trips that the user flew as explanations."""
    return trips.off_trip_evidence(_flagged_visits(spark, folder, own_only=True, run=run))


def user_itineraries(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Each booker's sorted ticket list."""
    t = Inputs(spark, folder)
    return visits.itineraries(t.orders(), t.segments(), run.ping_since)


def pings_with_itinerary(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Each ping with its user's sorted ticket list."""
    t = Inputs(spark, folder)
    return visits.pings_with_itinerary(t.pings(), t.orders(), t.segments(), run.ping_since)


# ------------------------------------------------- lookups and text files

def _lines(spark, folder, name):
    return Inputs(spark, folder).read(name, ["line_id", "value"])


def region_code_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load region codes into the `region_codes` lookup; refused lines go to a report table."""
    lines = _lines(spark, folder, src.REGION_CODE_LINES)
    tables.write_table(lookups.region_code_rejects(lines), "region_code_rejects")
    stored = tables.write_table(lookups.region_codes(lines).drop("line_id"), "region_codes")
    return stored.select("code", "province", "city")


def region_code_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Region codes from the pipe-separated file, its refused lines, and the typed load with
    fallbacks.
    """
    return lookups.region_code_rejects(_lines(spark, folder, src.REGION_CODE_LINES))


def region_code_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Region codes from the pipe-separated file, its refused lines, and the typed load with
    fallbacks.
    """
    return lookups.region_codes_typed(_lines(spark, folder, src.REGION_CODE_LINES))


def airport_area_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the airport workbook into `airport_areas`; skipped rows go to a report table."""
    rows = Inputs(spark, folder).read(src.AIRPORT_SHEET_ROWS)
    tables.write_table(lookups.airport_skipped(rows), "airport_area_skipped")
    return tables.write_table(lookups.airport_areas(rows), "airport_areas")


def airport_area_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows the airport loader leaves out, with the reason."""
    return lookups.airport_skipped(Inputs(spark, folder).read(src.AIRPORT_SHEET_ROWS))


def visit_dump_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows read back from a visit dump, with fallbacks for bad times and flags."""
    return lookups.parse_visit_dump(_lines(spark, folder, src.VISIT_DUMP_LINES))


def travel_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the travel-count file; malformed lines and the text form are saved."""
    lines = _lines(spark, folder, src.TRAVEL_COUNT_LINES)
    tables.write_table(lookups.travel_count_rejects(lines), "travel_count_rejects")
    hist = tables.write_table(lookups.travel_count_histogram(lines), "travel_count_histogram")
    tables.write_table(text_sink.delimited_lines(hist, "\t"), "travel_count_histogram_text", fmt="text")
    return hist


def travel_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of a two-field travel-count file, and its malformed lines."""
    return lookups.travel_count_rejects(_lines(spark, folder, src.TRAVEL_COUNT_LINES))


def id_card_region_city(spark: SparkSession, folder: str) -> DataFrame:
    """Birth region from the ID card's first six characters; the last region name an invoice
    address mentions.
    """
    t = Inputs(spark, folder)
    codes = lookups.region_codes(_lines(spark, folder, src.REGION_CODE_LINES))
    return lookups.id_card_region(t.read(src.USERS, ["user_id", "id_card", "born_city"]), codes)


def match_invoice_region(spark: SparkSession, folder: str) -> DataFrame:
    """Birth region from the ID card's first six characters; the last region name an invoice
    address mentions.
    """
    t = Inputs(spark, folder)
    codes = lookups.region_codes(_lines(spark, folder, src.REGION_CODE_LINES))
    orders = t.read(src.ORDERS, ["order_id", "invoice_address"]).where(F.col("invoice_address").isNotNull())
    return lookups.last_region_mentioned(orders, "order_id", "invoice_address", codes)


def abroad_legs_by_area(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Own legs to foreign airports per area of the airport workbook."""
    t = Inputs(spark, folder)
    legs = travel.own_window_legs(t.users(), t.orders(), t.segments(), run.as_of)
    areas = lookups.airport_areas(t.read(src.AIRPORT_SHEET_ROWS))
    return travel.legs_by_area(legs, areas)


# --------------------------------------------------- extracts and publish

def orders_pipe_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Ticketed orders as headerless pipe-separated text, read back from the files."""
    orders = rel.ticketed_orders(Inputs(spark, folder).orders())
    return exports.text_extract(orders, "orders_pipe_extract", exports.PIPE)


def resident_city_staging_text(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The weekly result as Ctrl-A separated text with a NULL token, read back."""
    return exports.text_extract(_weekly_result(spark, folder, run=run), "resident_city_staging_text",
                                exports.CTRL_A)


RESIDENT_TARGET = "resident_city_tags"
TRAVEL_TARGET = "travel_frequency_tags"


def publish_resident_city(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Guarded publishes (one audit row each) and the published table read back."""
    return publish.guarded_publish(_weekly_result(spark, folder, run=run), RESIDENT_TARGET,
                                   RESIDENT_PUBLISH_MIN_RATIO)


def publish_stored_period(spark: SparkSession, folder: str, period: str = "202611", target: str | None = None) -> DataFrame:
    """Publish the saved resident-city result of `period` to `target` and return the live rows.

    The model does not run again.  Without a target, the run gets a serving
    table of its own.  A period that is not stored is refused before anything
    is staged, and no row is returned.
    """
    target = target or f"resident_city_{period}_{uuid.uuid4().hex[:12]}"
    stored = publish.missing_text_to_null(
        Inputs(spark, folder).read(src.RESIDENT_CITY_SNAPSHOTS).where(F.col("period") == period)
        .select("user_id", "active_city", "resident_city"))
    if stored.isEmpty():
        return stored
    publish.guarded_publish(stored, target, RESIDENT_PUBLISH_MIN_RATIO)
    return publish.read_published(spark, target)


def publish_travel_frequency(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Guarded publishes (one audit row each) and the published table read back."""
    return publish.guarded_publish(_tiers(spark, folder, run=run), TRAVEL_TARGET, PUBLISH_MIN_RATIO)


def serving_db_extract(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Resident-city tags published to a serving table of the run's own, and read back in parallel slices."""
    target = f"{RESIDENT_TARGET}_{uuid.uuid4().hex[:12]}"
    publish.guarded_publish(_weekly_result(spark, folder, run=run), target, RESIDENT_PUBLISH_MIN_RATIO)
    return publish.read_published(spark, target)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 orders with the smallest order_id, saved as the sample table."""
    sample = rel.limit_rows(Inputs(spark, folder).orders(), 100, ["order_id"])
    return tables.write_table(sample, "air_orders_sample")


# -------------------------------------------------------------- monitors

def _open_input(spark, folder):
    return lambda name: Inputs(spark, folder).read(name)


def data_freshness(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Rule checks on newest rows and table metadata, error lines per log file, and the alerts
    delivered to the outbox.
    """
    rules = Inputs(spark, folder).read(src.FRESHNESS_RULES)
    return monitoring.data_freshness(spark, rules, _open_input(spark, folder), run.monitor_as_of)


def feed_day_gaps(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Days of the model's year on which the order, segment or ping feed is missing or thin."""
    t = Inputs(spark, folder)
    feeds = {src.ORDERS: "dt", src.SEGMENTS: "dt", src.PINGS: "event_date"}
    return monitoring.feed_day_gaps({name: t.read(name, [day]) for name, day in feeds.items()}, run.order_since, run.as_of)


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Rule checks on newest rows and table metadata, error lines per log file, and the alerts
    delivered to the outbox.
    """
    t = Inputs(spark, folder)
    return monitoring.table_freshness(t.read(src.FRESHNESS_RULES), t.read(src.TABLE_META)).drop("last_time")


def log_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rule checks on newest rows and table metadata, error lines per log file, and the alerts
    delivered to the outbox.
    """
    return monitoring.log_error_count(Inputs(spark, folder).read(src.ETL_LOG_LINES, ["log_file", "value"]))


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past publish decisions, with refusals in a row and the age of the live rows."""
    return monitoring.publish_history(Inputs(spark, folder).read(src.PUBLISH_AUDIT))


def alert_report(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """All alerts of the monitors, delivered to the on-call outbox and returned."""
    t = Inputs(spark, folder)
    rules = t.read(src.FRESHNESS_RULES)
    report = monitoring.alert_report(
        monitoring.data_freshness(spark, rules, _open_input(spark, folder), run.monitor_as_of),
        monitoring.table_freshness(rules, t.read(src.TABLE_META)),
        monitoring.log_error_count(t.read(src.ETL_LOG_LINES, ["log_file", "value"])))
    stored = tables.write_table(report, "alert_report")
    notify.deliver(stored)
    return stored


# --------------------------------------------------------- approximations

def approx_users_per_city(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Distinct users per city from daily sketches, the stored sketches themselves, quantiles of
    own segments per user, and the most pinged cities.
    """
    pings = ev.kept_pings(Inputs(spark, folder).read(src.PINGS, ["user_id", "city", "event_date"]),
                          run.ping_since)
    return sketches.users_per_city(sketches.daily_user_sketches(pings))


def update_city_user_sketches(spark: SparkSession, folder: str, table: str | None = None,
                              run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Daily run: store the sketches of days that are over, and add today's as they stand.

    The default table is named after the input folder, so sketches of
    different inputs never mix.
    """
    table = table or "city_user_sketches_" + hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    pings = ev.kept_pings(Inputs(spark, folder).read(src.PINGS, ["user_id", "city", "event_date"]),
                          run.ping_since)
    stored = spark.table(table) if tables.table_exists(spark, table) else None
    kept = tables.append_table(sketches.closed_day_sketches(pings, stored, run.as_of), table)
    return kept.unionByName(sketches.open_day_sketches(pings, run.as_of))


def approx_travel_count_quantiles(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Distinct users per city from daily sketches, the stored sketches themselves, quantiles of
    own segments per user, and the most pinged cities.
    """
    t = Inputs(spark, folder)
    counts = travel.own_order_counts(t.users(), t.orders(), t.segments(), run.as_of)
    per_user = counts.groupBy("user_id").agg(F.sum("travel_time").alias("n"))
    return sketches.count_quantiles(per_user, "n")


def approx_top_ping_cities(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """Distinct users per city from daily sketches, the stored sketches themselves, quantiles of
    own segments per user, and the most pinged cities.
    """
    pings = ev.kept_pings(Inputs(spark, folder).read(src.PINGS, ["user_id", "city", "event_date"]),
                          run.ping_since)
    return sketches.top_items(pings, "city", 20, out="pings_est")


# -------------------------------------------------------------- streaming
# Each job streams its input tables from the start into a fresh state
# folder, processes everything available, and returns what was committed.

def _stream(spark, folder, name):
    return stream_io.stream_parquet(spark, src.table_path(folder, name))


def streaming_ping_evidence(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The same signals and counts kept current from streams, late and repeated rows included."""
    state = run_folder(spark, "streaming_ping_evidence")
    stream_io.run_to_end(streams.start_ping_evidence(_stream(spark, folder, src.PINGS), state, run.ping_since))
    return streams.read_ping_evidence(spark, state)


def streaming_active_days(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The same signals and counts kept current from streams, late and repeated rows included."""
    state = run_folder(spark, "streaming_active_days")
    stream_io.run_to_end(streams.start_active_days(_stream(spark, folder, src.PINGS), state, run.ping_since))
    return streams.read_active_days(spark, state)


def streaming_log_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """The same signals and counts kept current from streams, late and repeated rows included."""
    state = run_folder(spark, "streaming_log_error_count")
    stream_io.run_to_end(streams.start_log_error_count(_stream(spark, folder, src.ETL_LOG_LINES), state))
    return streams.read_log_error_count(spark, state)


def streaming_own_order_counts(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The same signals and counts kept current from streams, late and repeated rows included."""
    state = run_folder(spark, "streaming_own_order_counts")
    bound = months_before(run.as_of, 36)
    query = streams.start_own_order_counts(_stream(spark, folder, src.ORDERS), _stream(spark, folder, src.SEGMENTS),
                                           Inputs(spark, folder).users(), state, bound)
    stream_io.run_to_end(query)
    return streams.read_own_order_counts(spark, state)


def streaming_visit_flags(spark: SparkSession, folder: str, run: RunDates = DEFAULT_RUN) -> DataFrame:
    """The same signals and counts kept current from streams, late and repeated rows included."""
    state = run_folder(spark, "streaming_visit_flags")
    stream_io.run_to_end(streams.start_visit_days(_stream(spark, folder, src.PINGS), state, run.ping_since))
    t = Inputs(spark, folder)
    tickets = trips.booked_tickets(t.orders(), t.segments(), visits.ticket_start(run.ping_since))
    return streams.read_visit_flags(spark, state, tickets)
