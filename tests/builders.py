"""Small made-up feed rows for tests; defaults fill the fields a test does not care about."""

from __future__ import annotations

from datetime import datetime, timezone

from eventide import schemas

BASE_MS = 1_709_510_400_000  # 2024-03-04 00:00:00 UTC, a whole day


def ingest(ms: int, lag_ms: int = 100) -> datetime:
    return datetime.fromtimestamp((ms + lag_ms) / 1000, tz=timezone.utc)


def ticks(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        ts = r.get("timestamp", BASE_MS + i * 1000)
        out.append((r.get("symbol", "AAPL"), r.get("price", 100.0), r.get("volume", 10),
                    ts, r.get("exchange", "NSD"), r.get("bid"), r.get("ask"), r.get("market_cap", 1),
                    r.get("symbol", "AAPL"), schemas.STOCK_TOPIC, r.get("partition", 0),
                    r.get("offset", i), ingest(ts, r.get("lag", 100))))
    return spark.createDataFrame(out, schemas.STOCK_TICKS)


def events(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        ts = r.get("timestamp", BASE_MS + i * 1000)
        user = r.get("user_id", "user_1")
        out.append((r.get("event_id", f"e{i}"), user, r.get("event_type", "PAGE_VIEW"), ts,
                    r.get("session_id", "s1"), r.get("page"), None, "10.0.0.1", "US", "mobile",
                    user, schemas.USER_TOPIC, r.get("partition", 0), r.get("offset", i),
                    ingest(ts, r.get("lag", 100))))
    return spark.createDataFrame(out, schemas.USER_EVENTS)


def readings(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        ts = r.get("timestamp", BASE_MS + i * 1000)
        sensor = r.get("sensor_id", "sensor_1")
        out.append((sensor, r.get("sensor_type", "temperature"), r.get("location", "site_a"),
                    r.get("value", 20.0), "C", ts, r.get("battery_level", 80), r.get("metadata"),
                    sensor, schemas.SENSOR_TOPIC, r.get("partition", 0), r.get("offset", i),
                    ingest(ts, r.get("lag", 100))))
    return spark.createDataFrame(out, schemas.SENSOR_READINGS)


def weather(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        ts = r.get("timestamp", BASE_MS + i * 1000)
        station = r.get("station_id", "station_1")
        out.append((station, r.get("temperature", 20.0), r.get("humidity", 50.0), 1000.0,
                    r.get("wind_speed", 5.0), 90, ts, (1.0, 2.0), station, schemas.WEATHER_TOPIC,
                    r.get("partition", 0), r.get("offset", i), ingest(ts, r.get("lag", 100))))
    return spark.createDataFrame(out, schemas.WEATHER_READINGS)


def sites(spark, rows: list[tuple[str, str]]):
    return spark.createDataFrame([(loc, "plant", st, 1.0, 2.0) for loc, st in rows],
                                 schemas.SITE_STATIONS)
