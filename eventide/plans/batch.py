"""Batch jobs over a folder of feed tables.

Each function takes the session and the folder holding ``<table>.parquet`` and
returns the result as a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import is_finite
from eventide.operators import correlate, health, market, rules, sensors, users
from eventide.sources.feeds import (
    distinct_records,
    finite_sensor_readings,
    read_table,
    valid_ticks,
    with_event_time,
)


def feed_tables(spark: SparkSession, tables_dir: str, names=health.FEEDS) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _where(rows: DataFrame, condition: Column | None) -> DataFrame:
    """Rows that meet a condition, applied before copies are dropped: copies are identical, so less is shuffled."""
    return rows if condition is None else rows.filter(condition)


def valid_tick_rows(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return valid_ticks(_where(read_table(spark, tables_dir, "stock_ticks"), where))


def distinct_events(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return with_event_time(distinct_records(_where(read_table(spark, tables_dir, "user_events"), where)))


def distinct_readings(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return with_event_time(distinct_records(_where(read_table(spark, tables_dir, "sensor_readings"), where)))


def distinct_weather(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return with_event_time(distinct_records(_where(read_table(spark, tables_dir, "weather_readings"), where)))


# Market -------------------------------------------------------------------

def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute market summary over valid ticks."""
    return market.overview(valid_tick_rows(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute moving average price per symbol, every minute."""
    return market.moving_average(valid_tick_rows(spark, tables_dir))


def volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute volume statistics per symbol."""
    return market.volume_stats(valid_tick_rows(spark, tables_dir))


def moving_average_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that move their window's running mean price by more than 5%."""
    return market.moving_average_alerts(valid_tick_rows(spark, tables_dir))


def volume_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with more than three times their minute's running mean volume."""
    return market.volume_surges(valid_tick_rows(spark, tables_dir))


def volatility_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose mean absolute return over the last 20 prices exceeds 2%."""
    return market.volatility_alerts(valid_tick_rows(spark, tables_dir))


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price and volume per symbol and minute, without gaps."""
    return market.price_bars(valid_tick_rows(spark, tables_dir))


def market_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute top gainers, losers and trend by return."""
    return market.movers(valid_tick_rows(spark, tables_dir))


# Consumer rules -------------------------------------------------------------

def validate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks rejected for a missing, non-finite or non-positive price, with the reason."""
    return rules.rejected_ticks(read_table(spark, tables_dir, "stock_ticks"))


def high_volume_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks trading more than 100,000 shares."""
    return rules.high_volume_trades(valid_tick_rows(spark, tables_dir, rules.high_volume_condition()))


def wide_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks whose bid-ask spread exceeds 1% of the price."""
    return rules.wide_spreads(valid_tick_rows(spark, tables_dir, rules.wide_spread_condition()))


def extreme_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings above 50 or below -20 degrees."""
    return rules.extreme_weather(read_table(spark, tables_dir, "weather_readings"))


def high_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings with wind speed above 50."""
    return rules.high_wind(read_table(spark, tables_dir, "weather_readings"))


def sensor_temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature sensor readings above 50 or below -5."""
    return rules.sensor_temperature_alerts(read_table(spark, tables_dir, "sensor_readings"))


def low_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings with a battery level below 10."""
    return rules.low_battery(read_table(spark, tables_dir, "sensor_readings"))


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events with their user and session."""
    return rules.purchase_events(read_table(spark, tables_dir, "user_events"))


def login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login events with their user and page."""
    return rules.login_events(read_table(spark, tables_dir, "user_events"))


def conversion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that count as conversion steps (purchase, signup, subscription, add to cart)."""
    return rules.conversion_events(read_table(spark, tables_dir, "user_events"))


def lag_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose end-to-end lag exceeds their feed's limit."""
    return rules.lag_alerts(feed_tables(spark, tables_dir, list(rules.LAG_LIMITS_MS)))


def consumer_rule_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer rule that fires, per record, over all four feeds."""
    return rules.consumer_rule_checks(feed_tables(spark, tables_dir))


# Users ------------------------------------------------------------------------

def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per session id, split by gaps over 30 minutes."""
    return users.sessions(distinct_events(spark, tables_dir))


def user_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that converted or hold more than five events."""
    return users.journeys(users.sessions(distinct_events(spark, tables_dir)))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly segment, activity score and engagement level per user."""
    return users.segments(distinct_events(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily conversion funnels of users who purchased."""
    return users.funnels(distinct_events(spark, tables_dir, F.col("event_type").isin(rules.CONVERSION_TYPES))).drop("purchase_time")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new users are active on that day and on every later one."""
    return users.retention(read_table(spark, tables_dir, "user_events"))


def session_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each client pauses inside its session ids."""
    return users.gap_profile(distinct_events(spark, tables_dir))


def search_term_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search terms lead to a purchase in the same session."""
    return users.term_conversions(distinct_events(spark, tables_dir))


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and estimated distinct users per hour."""
    return users.active_users(distinct_events(spark, tables_dir))


# Sensors ------------------------------------------------------------------------

def sensor_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute statistics per sensor and type, every minute."""
    return sensors.statistics(finite_sensor_readings(read_table(spark, tables_dir, "sensor_readings")))


def sensor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose running z-score in their window exceeds 2.5."""
    return sensors.anomalies(finite_sensor_readings(read_table(spark, tables_dir, "sensor_readings")))


def sensor_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that call for maintenance: low battery, else stale on arrival."""
    return sensors.maintenance(distinct_readings(spark, tables_dir))


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health line per sensor."""
    return sensors.health_report(distinct_readings(spark, tables_dir))


def battery_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each sensor's battery has left before it calls for maintenance."""
    return sensors.battery_forecast(distinct_readings(spark, tables_dir))


def silent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a sensor or weather station sent nothing for over a minute."""
    return sensors.silences(distinct_readings(spark, tables_dir), "sensor_id").unionByName(
        sensors.silences(distinct_weather(spark, tables_dir), "station_id"))


# Correlation --------------------------------------------------------------------

def search_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search events tagged with the first watched symbol their page mentions."""
    return correlate.tagged_searches(
        distinct_events(spark, tables_dir, F.col("event_type") == "SEARCH")).select(
        "topic_partition", "record_offset", "user_id", "event_time", "page", "symbol")


def _ticks_and_searches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return valid_tick_rows(spark, tables_dir), correlate.tagged_searches(
        distinct_events(spark, tables_dir, F.col("event_type") == "SEARCH"))


def stock_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged searches paired with valid ticks of their symbol within two minutes."""
    return correlate.stock_interest(*_ticks_and_searches(spark, tables_dir))


def symbol_interest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched symbol and hour: searches, searchers, ticks and pairs."""
    return correlate.symbol_interest_summary(*_ticks_and_searches(spark, tables_dir))


def search_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched symbol's price when it was searched for, and two minutes later."""
    return correlate.search_price_moves(*_ticks_and_searches(spark, tables_dir))


def _sensor_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlate.sensor_weather(
        distinct_readings(spark, tables_dir, (F.col("sensor_type") == "temperature") & is_finite("value")),
        distinct_weather(spark, tables_dir, is_finite("temperature")), read_table(spark, tables_dir, "site_stations"))


def sensor_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings and their site's station readings two minutes apart or less, differing by over ten degrees."""
    return _sensor_weather(spark, tables_dir)


# Feed health --------------------------------------------------------------------

def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, distinct, accepted and failed records per feed topic."""
    return health.message_counts(feed_tables(spark, tables_dir))


def lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total, mean, minimum and maximum end-to-end lag per topic."""
    return health.lag_summary(feed_tables(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 end-to-end lag per topic."""
    return health.lag_quantiles(feed_tables(spark, tables_dir))


def message_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per second per topic over five-minute windows every 30 seconds."""
    return health.message_rates(feed_tables(spark, tables_dir))


def producer_send_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send attempts, successes and failures per producer, topic and error class."""
    return health.producer_send_counts(read_table(spark, tables_dir, "send_attempts"))


def producer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends and failures per second per producer over five-minute windows every 30 seconds."""
    return health.producer_rates(read_table(spark, tables_dir, "send_attempts"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records arriving behind the ten-minute watermark a stream would hold."""
    return health.late_arrivals(feed_tables(spark, tables_dir))


def redelivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered rows and retried payloads per topic."""
    return health.redelivery_duplicates(feed_tables(spark, tables_dir))


def feed_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly deliveries, redeliveries, lag alerts, late records and worst lag per topic."""
    return health.feed_health_report(feed_tables(spark, tables_dir))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends reported against records landed, per topic and hour."""
    return health.delivery_reconciliation(read_table(spark, tables_dir, "send_attempts"),
                                          feed_tables(spark, tables_dir))


def _alerts(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, str, str]]:
    """Every alert that the analytics raise, with the columns of its subject and its time."""
    ticks = valid_tick_rows(spark, tables_dir)
    finite = finite_sensor_readings(read_table(spark, tables_dir, "sensor_readings"))
    return [
        ("MOVING_AVERAGE_CHANGE", market.moving_average_alerts(ticks), "symbol", "event_time"),
        ("VOLUME_SURGE", market.volume_surges(ticks), "symbol", "event_time"),
        ("HIGH_VOLATILITY", market.volatility_alerts(ticks), "symbol", "event_time"),
        ("SENSOR_ANOMALY", sensors.anomalies(finite), "sensor_key", "event_time"),
        ("SENSOR_MAINTENANCE", sensors.maintenance(distinct_readings(spark, tables_dir)), "sensor_id",
         "last_seen"),
        ("WEATHER_SENSOR_CORRELATION", _sensor_weather(spark, tables_dir), "sensor_id", "event_time"),
    ]


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly alert counts across every alert the analytics raise."""
    return health.alert_digest(_alerts(spark, tables_dir))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated alerts about one symbol or sensor as incidents, ended by five quiet minutes."""
    return health.alert_incidents(_alerts(spark, tables_dir))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledged sends that never landed, landed records without a receipt, and those with several."""
    return health.delivery_audit(read_table(spark, tables_dir, "send_receipts"), feed_tables(spark, tables_dir))


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained producer failure, throughput and consumer error rates."""
    from eventide.sources import codecs

    raw = read_table(spark, tables_dir, "raw_records")
    classified = codecs.classify_raw_records(raw).select(
        "topic", "record_time", (F.col("status") == "quarantined").alias("is_error"))
    return health.sustained_alerts(read_table(spark, tables_dir, "send_attempts"), classified)
