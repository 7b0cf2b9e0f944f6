"""Declared schemas of the event feeds, the raw topic capture and the lookups.

Every reader in the package applies these schemas; nothing is inferred, so a
change in the files shows up as a read error instead of a silent type drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("record_key", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
]

STOCK_TICK_PAYLOAD = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("market_cap", T.LongType()),
])

USER_EVENT_PAYLOAD = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
])

SENSOR_READING_PAYLOAD = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("battery_level", T.IntegerType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

GEO_POINT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WEATHER_READING_PAYLOAD = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("location", GEO_POINT),
])


def _with_envelope(payload: T.StructType) -> T.StructType:
    return T.StructType(list(payload.fields) + ENVELOPE)


STOCK_TICKS = _with_envelope(STOCK_TICK_PAYLOAD)
USER_EVENTS = _with_envelope(USER_EVENT_PAYLOAD)
SENSOR_READINGS = _with_envelope(SENSOR_READING_PAYLOAD)
WEATHER_READINGS = _with_envelope(WEATHER_READING_PAYLOAD)

RAW_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("record_time", T.TimestampType()),
])

SEND_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("producer_instance", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("message_format", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("payload_bytes", T.IntegerType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error_class", T.StringType()),
    T.StructField("acked_at", T.TimestampType()),
])

SEND_RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("producer_instance", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("acked_at", T.TimestampType()),
])

SITE_STATIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("site_kind", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "stock_ticks": STOCK_TICKS,
    "user_events": USER_EVENTS,
    "sensor_readings": SENSOR_READINGS,
    "weather_readings": WEATHER_READINGS,
    "raw_records": RAW_RECORDS,
    "send_attempts": SEND_ATTEMPTS,
    "send_receipts": SEND_RECEIPTS,
    "site_stations": SITE_STATIONS,
}

# Topic names of the four input feeds and the wire format each one carries.
STOCK_TOPIC = "stock-prices-protobuf"
USER_TOPIC = "user-events-protobuf"
SENSOR_TOPIC = "iot-sensors-avro"
WEATHER_TOPIC = "weather-data-avro"

TOPIC_FORMATS = {
    STOCK_TOPIC: "protobuf",
    USER_TOPIC: "protobuf",
    SENSOR_TOPIC: "avro",
    WEATHER_TOPIC: "avro",
}

# Registry schema ids of the four payload schemas.
STOCK_SCHEMA_ID = 101
USER_SCHEMA_ID = 102
SENSOR_SCHEMA_ID = 201
WEATHER_SCHEMA_ID = 202

SCHEMA_TOPICS = {
    STOCK_SCHEMA_ID: STOCK_TOPIC,
    USER_SCHEMA_ID: USER_TOPIC,
    SENSOR_SCHEMA_ID: SENSOR_TOPIC,
    WEATHER_SCHEMA_ID: WEATHER_TOPIC,
}
