"""Record-level checks the feed consumer applies: validation and threshold rules.

All are stateless filters, the same on a table and on a stream. Comparisons are
strict, and NaN or null never satisfies one (Spark orders NaN above every
number, so each rule on a double excludes NaN explicitly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import epoch_ms
from eventide.sources.feeds import distinct_records, tick_rejection_reason, with_event_time

HIGH_VOLUME = 100_000
WIDE_SPREAD_PCT = 1.0
HOT_WEATHER = 50.0
COLD_WEATHER = -20.0
HIGH_WIND = 50.0
HOT_SENSOR = 50.0
COLD_SENSOR = -5.0
LOW_BATTERY = 10

# Lag limits per feed in milliseconds; stock ticks have none.
LAG_LIMITS_MS = {"user_events": 500, "sensor_readings": 2000, "weather_readings": 5000}

# Event types that count as conversion steps.
CONVERSION_TYPES = ["PURCHASE", "SIGNUP", "SUBSCRIPTION", "ADD_TO_CART"]


def lag_ms(now: Column | None = None) -> Column:
    """End-to-end lag: "now" (ms, truncated) minus the payload's event time.

    "Now" is the record's ingest time unless a column is given, such as
    ``F.current_timestamp()`` for the wall clock; ingest time keeps re-runs
    reproducible.
    """
    return epoch_ms(F.col("ingest_time") if now is None else now) - F.col("timestamp")


# Copies of a record are identical, so each rule filters before the shuffle that drops them.

def rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks whose price is missing, not finite or not positive, with the reason."""
    return (distinct_records(ticks.filter(tick_rejection_reason().isNotNull()))
            .withColumn("reason", tick_rejection_reason())
            .select("topic_partition", "record_offset", "symbol", "price", "reason"))


def high_volume_condition() -> Column:
    return F.col("volume") > HIGH_VOLUME


def spread_columns() -> dict[str, Column]:
    spread = F.col("ask") - F.col("bid")
    return {"spread": spread, "spread_pct": spread / F.col("price") * 100}


def wide_spread_condition() -> Column:
    # Also asked of ticks whose price has not been validated yet. Spark puts NaN above every number.
    percent = F.try_divide(F.col("ask") - F.col("bid"), F.col("price")) * 100
    return (percent > WIDE_SPREAD_PCT) & ~F.isnan(percent)


def extreme_weather_condition() -> Column:
    t = F.col("temperature")
    return ((t > HOT_WEATHER) & ~F.isnan(t)) | (t < COLD_WEATHER)


def high_wind_condition() -> Column:
    return (F.col("wind_speed") > HIGH_WIND) & ~F.isnan("wind_speed")


def sensor_temperature_condition() -> Column:
    v = F.col("value")
    return (F.col("sensor_type") == "temperature") & (((v > HOT_SENSOR) & ~F.isnan(v)) | (v < COLD_SENSOR))


def low_battery_condition() -> Column:
    return F.col("battery_level") < LOW_BATTERY


def high_volume_trades(valid_ticks: DataFrame) -> DataFrame:
    return valid_ticks.filter(high_volume_condition()).select(
        "topic_partition", "record_offset", "symbol", "event_time", "price", "volume")


def wide_spreads(valid_ticks: DataFrame) -> DataFrame:
    return (valid_ticks.filter(wide_spread_condition()).withColumns(spread_columns())
            .select("topic_partition", "record_offset", "symbol", "price", "bid", "ask",
                    "spread", "spread_pct"))


def extreme_weather(weather: DataFrame) -> DataFrame:
    return (with_event_time(distinct_records(weather.filter(extreme_weather_condition())))
            .select("topic_partition", "record_offset", "station_id", "event_time", "temperature"))


def high_wind(weather: DataFrame) -> DataFrame:
    return (with_event_time(distinct_records(weather.filter(high_wind_condition())))
            .select("topic_partition", "record_offset", "station_id", "event_time", "wind_speed"))


def sensor_temperature_alerts(readings: DataFrame) -> DataFrame:
    return (with_event_time(distinct_records(readings.filter(sensor_temperature_condition())))
            .select("topic_partition", "record_offset", "sensor_id", "event_time", "value"))


def low_battery(readings: DataFrame) -> DataFrame:
    return (with_event_time(distinct_records(readings.filter(low_battery_condition())))
            .select("topic_partition", "record_offset", "sensor_id", "event_time", "battery_level"))


def events_of_type(events: DataFrame, event_type: str, columns: list[str]) -> DataFrame:
    """Distinct events whose type equals ``event_type`` exactly (case and spaces matter)."""
    return (with_event_time(distinct_records(events.filter(F.col("event_type") == event_type)))
            .select("topic_partition", "record_offset", *columns))


def purchase_events(events: DataFrame) -> DataFrame:
    return events_of_type(events, "PURCHASE", ["user_id", "session_id", "event_time"])


def login_events(events: DataFrame) -> DataFrame:
    return events_of_type(events, "LOGIN", ["user_id", "page", "event_time"])


def conversion_events(events: DataFrame) -> DataFrame:
    return (with_event_time(distinct_records(events.filter(F.col("event_type").isin(CONVERSION_TYPES))))
            .select("topic_partition", "record_offset", "user_id", "session_id", "event_type",
                    "event_time"))


def lag_alerts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Records whose end-to-end lag exceeds their feed's limit, over the limited feeds."""
    parts = []
    for name, limit in LAG_LIMITS_MS.items():
        if name not in feeds:
            continue
        df = distinct_records(feeds[name].filter(lag_ms() > limit)).select(
            "topic", "topic_partition", "record_offset", "record_key",
            lag_ms().alias("lag_ms"), F.lit(limit).cast("bigint").alias("limit_ms"))
        parts.append(df)
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fired(rules: dict[str, Column]) -> Column:
    """Names of the rules that hold, as an array (empty when none)."""
    named = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*named), lambda r: r.isNotNull())


def consumer_rule_checks(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per record and rule that fires, over the feeds given (all four by default).

    Each feed is read and de-duplicated once; all its rules are evaluated in one
    projection and exploded, instead of one scan per rule.
    """
    lag = lag_ms()
    per_feed = {
        "stock_ticks": (lambda df: df.filter(tick_rejection_reason().isNull()), {
            "HIGH_VOLUME": high_volume_condition(),
            "WIDE_SPREAD": wide_spread_condition(),
        }),
        "user_events": (None, {
            "PURCHASE": F.col("event_type") == "PURCHASE",
            "LOGIN": F.col("event_type") == "LOGIN",
            "HIGH_LAG": lag > LAG_LIMITS_MS["user_events"],
        }),
        "sensor_readings": (None, {
            "SENSOR_TEMPERATURE": sensor_temperature_condition(),
            "LOW_BATTERY": low_battery_condition(),
            "HIGH_LAG": lag > LAG_LIMITS_MS["sensor_readings"],
        }),
        "weather_readings": (None, {
            "EXTREME_WEATHER": extreme_weather_condition(),
            "HIGH_WIND": high_wind_condition(),
            "HIGH_LAG": lag > LAG_LIMITS_MS["weather_readings"],
        }),
    }
    parts = []
    for name, (pre, rules) in per_feed.items():
        if name not in feeds:
            continue
        df = feeds[name]
        if pre is not None:
            df = pre(df)
        df = distinct_records(df.filter(F.size(_fired(rules)) > 0)).select(
            "topic", "topic_partition", "record_offset", "record_key",
            F.explode(_fired(rules)).alias("rule"), lag.alias("lag_ms"))
        parts.append(df)
    return _union(parts)
