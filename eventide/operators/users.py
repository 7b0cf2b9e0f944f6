"""Clickstream analytics: sessions, journeys, hourly segments, daily funnels.

Inputs are distinct user events with ``event_time``. Event types are compared
as exact text, so dirty spellings ('purchase', ' PURCHASE') count as types of
their own and never as a purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import DAY_MS, EVENT_ORDER, MINUTE_MS, floor_div, order_key
from eventide.functions.sequence import previous_row, running_total_before, with_chunk
from eventide.operators.rules import CONVERSION_TYPES

SESSION_GAP_MS = 30 * MINUTE_MS


def _ordered_types(type_col: str = "event_type") -> Column:
    """The event types of a group in event order (a sorted list of order structs)."""
    steps = F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, F.col(type_col).alias("t"))))
    return F.transform(steps, lambda s: s["t"])


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Sessions per session id: a new one starts after a gap longer than ``gap_ms``.

    Two levels, so a session id holding a large share of the events never sits
    in one task:

    1. events are cut into segments per (session id, time chunk) with one
       sorted pass; a segment ends where the gap to the next event is too long;
    2. the segments (bounded by chunks and sessions, not by events) are
       stitched in order: a segment continues the previous one unless the gap
       between them is too long, and the segments of a session are merged.

    A late event that fills a gap simply becomes part of the order, so it joins
    the runs on both sides.
    """
    rows = with_chunk(events.select("session_id", "user_id", "event_type", *EVENT_ORDER),
                      "timestamp", chunk_ms)
    in_chunk = Window.partitionBy("session_id", "chunk").orderBy(*[F.col(c) for c in EVENT_ORDER])
    breaks = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(in_chunk) > gap_ms, F.lit(False))
    rows = rows.withColumn("breaks", breaks.cast("int")).withColumn(
        "segment", F.sum("breaks").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    segments = rows.groupBy("session_id", "chunk", "segment").agg(
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.min(order_key()).alias("first_order"),
        F.min_by("user_id", order_key()).alias("user_id"),
        F.count("*").alias("events"),
        _ordered_types().alias("types"),
        F.bool_or(F.col("event_type") == "PURCHASE").alias("purchased"),
    )
    along = Window.partitionBy("session_id").orderBy("chunk", "segment")
    starts = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(along) <= gap_ms, F.lit(False))
    segments = segments.withColumn("starts", (~starts).cast("int")).withColumn(
        "session_no", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    merged = segments.groupBy("session_id", "session_no").agg(
        F.min("first_ms").alias("session_ms"),
        F.max("last_ms").alias("last_ms"),
        F.min_by("user_id", "first_order").alias("user_id"),
        F.sum("events").alias("total_events"),
        F.sort_array(F.collect_list(F.struct("first_order", "types"))).alias("parts"),
        F.bool_or("purchased").alias("is_converted"),
    )
    return merged.select(
        "session_id",
        F.timestamp_millis("session_ms").alias("session_start"),
        F.timestamp_millis("last_ms").alias("session_end"),
        "user_id",
        F.col("total_events").cast("bigint").alias("total_events"),
        F.floor((F.col("last_ms") - F.col("session_ms")) / MINUTE_MS).cast("bigint")
        .alias("duration_minutes"),
        F.flatten(F.transform("parts", lambda p: p["types"])).alias("event_types"),
        "is_converted",
    )


def numbered_events(events: DataFrame, carry: list[str], gap_ms: int = SESSION_GAP_MS, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Events with ``session_no``, the number of their session within the session id.

    Sessions are those of ``sessions``. Starts are counted per time chunk and the counts of
    earlier chunks added, so no task holds a whole session id.
    """
    keys = ["session_id"]
    rows = with_chunk(events.select(*keys, *EVENT_ORDER, *carry), "timestamp", chunk_ms)
    rows = previous_row(rows, keys, EVENT_ORDER, ["timestamp"])
    starts = F.coalesce(F.col("timestamp") - F.col("previous.timestamp") > gap_ms, F.lit(True))
    here = F.sum("starts").over(Window.partitionBy(*keys, "chunk").orderBy(*EVENT_ORDER))
    rows = rows.withColumn("starts", starts.cast("int")).withColumn("here", here)
    return running_total_before(rows, keys, "starts").select(
        *keys, (F.col("here") + F.col("before_chunk")).alias("session_no"), *EVENT_ORDER, *carry)


def search_term(page: str = "page") -> Column:
    """What a search page was asked for: its parameter ``q``, decoded, in lower case and with single spaces.

    Null without the parameter or a word in it. A term with invalid escapes keeps them as they are.
    """
    given = F.regexp_extract(page, "[?&]q=([^&#]*)", 1)
    decoded = F.coalesce(F.try_url_decode(given), F.replace(given, F.lit("+"), F.lit(" ")))
    return F.nullif(F.trim(F.regexp_replace(F.lower(decoded), r"(?U)\s+", " ")), F.lit(""))


def term_conversions(events: DataFrame, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Per search term: searches, users, sessions, and the sessions with a purchase after its first search.

    A purchase follows the search if the session's last one does. Events are numbered once,
    and summed up to a row per session, term and user before sessions are looked at as a whole.
    """
    is_search, is_purchase = F.col("event_type") == "SEARCH", F.col("event_type") == "PURCHASE"
    steps = numbered_events(events.select("session_id", "user_id", *EVENT_ORDER, F.when(is_search, search_term()).alias("term"),
                                          is_purchase.alias("purchase")), ["user_id", "term", "purchase"], chunk_ms=chunk_ms)
    # What is bought has no term, and gives one row per session and user.
    asked = steps.filter("term IS NOT NULL OR purchase").groupBy("session_id", "session_no", "term", "user_id").agg(
        F.count("*").alias("searches"), F.min(order_key()).alias("asked"),
        F.max(F.when(F.col("purchase"), order_key())).alias("bought"))
    bought = F.max("bought").over(Window.partitionBy("session_id", "session_no"))
    session = F.struct("session_id", "session_no")
    return asked.withColumn("bought", bought).filter("term IS NOT NULL").groupBy("term").agg(
        F.sum("searches").alias("searches"), F.countDistinct("user_id").alias("users"),
        F.countDistinct(session).alias("sessions"),
        F.countDistinct(F.when(F.col("bought") > F.col("asked"), session)).alias("converted_sessions")).withColumn(
        "conversion_rate", F.col("converted_sessions") / F.col("sessions"))


def gap_profile(events: DataFrame, session_gap_ms: int = SESSION_GAP_MS, chunk_ms: int = MINUTE_MS,
                block_ms: int = MINUTE_MS) -> DataFrame:
    """Exact percentiles of the pauses between the events of a session id, per user who ended them.

    Gaps are counted by length, and the counts are summed up in order of length: first
    within blocks of similar lengths, then over the blocks. So a user with any number of
    gaps is spread over their blocks, and no list of gaps is made.
    """
    rows = with_chunk(events.select("session_id", "user_id", *EVENT_ORDER), "timestamp", chunk_ms)
    gaps = previous_row(rows, ["session_id"], EVENT_ORDER, ["timestamp"]).filter("previous IS NOT NULL").select(
        "user_id", (F.col("timestamp") - F.col("previous.timestamp")).alias("gap_ms"))
    counts = with_chunk(gaps.groupBy("user_id", "gap_ms").agg(F.count("*").alias("gaps")), "gap_ms", block_ms, "block")
    lengths = counts.withColumn("up_to_here", F.sum("gaps").over(Window.partitionBy("user_id", "block").orderBy("gap_ms")))
    ranked = running_total_before(lengths, ["user_id"], "gaps", "block").withColumn(
        "rank", F.col("up_to_here") + F.col("before_block"))
    share = lambda percent: F.min(F.when(100 * F.col("rank") >= percent * F.col("all"), F.col("gap_ms")))
    return ranked.groupBy("user_id").agg(
        F.sum("gaps").alias("gaps"), share(50).alias("median_gap_ms"), share(95).alias("p95_gap_ms"),
        share(99).alias("p99_gap_ms"), F.max("gap_ms").alias("max_gap_ms"),
        F.coalesce(F.sum(F.when(F.col("gap_ms") > session_gap_ms, F.col("gaps"))), F.lit(0)).cast("bigint").alias("session_breaks"))


def is_complete_journey(min_events: int = 5) -> Column:
    """A session is a complete journey when it converted or holds more than ``min_events``."""
    return F.col("is_converted") | (F.col("total_events") > min_events)


def journeys(sessions_df: DataFrame, min_events: int = 5) -> DataFrame:
    """Complete journeys: sessions with a purchase or more than ``min_events`` events."""
    return sessions_df.filter(is_complete_journey(min_events)).select(
        "session_id", "session_start", "user_id", "total_events", "duration_minutes",
        F.col("event_types").alias("conversion_path"), "is_converted")


def segment_columns(n: Column, d: Column, purchased: Column) -> dict[str, Column]:
    """Segment, activity score and engagement level from event count, distinct types
    and whether the user purchased."""
    score = F.least(n * d / F.lit(10.0), F.lit(10.0))
    return {
        "segment": (F.when(purchased, "CUSTOMER")
                    .when(n > 10, "HIGH_ENGAGEMENT")
                    .when(n > 3, "MEDIUM_ENGAGEMENT")
                    .otherwise("LOW_ENGAGEMENT")),
        "activity_score": score,
        "engagement_level": (F.when(score > 7, "HIGH").when(score > 4, "MEDIUM")
                             .otherwise("LOW")),
    }


def segments(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per user and hour: segment, activity score, engagement level, last activity.

    Every aggregate here (count, type set, flag, max) combines map-side, so a
    heavy user is pre-aggregated before the shuffle.
    """
    agg = events.groupBy("user_id", F.window("event_time", size).alias("window")).agg(
        F.count("*").alias("event_count"),
        F.size(F.collect_set("event_type")).alias("distinct_types"),
        F.bool_or(F.col("event_type") == "PURCHASE").alias("purchased"),
        F.max("event_time").alias("last_active_time"),
    )
    cols = segment_columns(F.col("event_count"), F.col("distinct_types"), F.col("purchased"))
    return agg.select(
        "user_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        cols["segment"].alias("segment"), cols["activity_score"].alias("activity_score"),
        cols["engagement_level"].alias("engagement_level"),
        F.col("event_count").cast("bigint").alias("event_count"), "last_active_time",
    )


def funnels(events: DataFrame, size: str = "1 day") -> DataFrame:
    """Per user and UTC day with a purchase: ordered conversion steps, their count,
    and whole minutes from the first step to the last purchase."""
    steps = events.filter(F.col("event_type").isin(CONVERSION_TYPES))
    agg = steps.groupBy("user_id", F.window("event_time", size).alias("window")).agg(
        _ordered_types().alias("funnel_steps"),
        F.count("*").alias("touchpoints"),
        F.min("timestamp").alias("first_ms"),
        F.max(F.when(F.col("event_type") == "PURCHASE", F.col("timestamp"))).alias("purchase_ms"),
    ).filter(F.col("purchase_ms").isNotNull())
    return agg.select(
        "user_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.lit("PURCHASE").alias("conversion_type"),
        "funnel_steps",
        F.col("touchpoints").cast("bigint").alias("touchpoints"),
        F.floor((F.col("purchase_ms") - F.col("first_ms")) / MINUTE_MS).cast("bigint")
        .alias("time_to_convert"),
        F.timestamp_millis("purchase_ms").alias("purchase_time"),
    )


def active_users(events: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Exact events and estimated distinct users per hour (HyperLogLog++, mergeable
    in any split or order)."""
    return events.groupBy(F.window("event_time", size).alias("window")).agg(
        F.count("*").alias("event_count"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             F.col("event_count").cast("bigint"), F.col("active_users").cast("bigint"))


def retention(events: DataFrame) -> DataFrame:
    """For each day's new users, how many are active on that day and on each later one, zeros included.

    A user is summed up to the set of their active days, and those to one count per pair of
    days, so neither busy users nor busy days gather in one task.
    """
    day = F.timestamp_millis(floor_div(F.col("timestamp"), DAY_MS) * DAY_MS)
    users = events.groupBy("user_id").agg(F.collect_set(day).alias("days"))
    counts = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("active_day")).groupBy(
        "cohort_day", "active_day").agg(F.count("*").alias("active_users"))
    latest = counts.agg(F.max("active_day")).scalar()
    cohorts = counts.filter("cohort_day = active_day").select("cohort_day", F.col("active_users").alias("new_users"), latest.alias("latest"))
    days = cohorts.withColumn("active_day", F.explode(F.sequence("cohort_day", "latest", F.expr("INTERVAL 1 DAY"))))
    active = F.coalesce("active_users", F.lit(0))
    return days.join(counts, ["cohort_day", "active_day"], "left").select(
        "cohort_day", "active_day", "new_users", active.alias("active_users"), (active / F.col("new_users")).alias("retention"))
