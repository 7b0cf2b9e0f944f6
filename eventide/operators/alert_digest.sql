-- What alert digest returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH a AS (
  SELECT 'MOVING_AVERAGE_CHANGE' AS alert_type, symbol AS subject, event_time AS t FROM (
    WITH t AS (
      SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
    ), v AS (
      SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
    ), w AS (
      SELECT v.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM v, range(0, 5) r(k)
    ), r AS (
      SELECT *, avg(price) OVER (PARTITION BY symbol, ws ORDER BY timestamp, topic_partition, record_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
      FROM w
    ), r2 AS (
      SELECT *, lag(cur) OVER (PARTITION BY symbol, ws ORDER BY timestamp, topic_partition, record_offset) AS prev FROM r
    )
    SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
           topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
           cur AS current_average, prev AS previous_average, (cur - prev) / prev * 100 AS change_percent,
           'MOVING_AVERAGE_CHANGE' AS alert_type
    FROM r2 WHERE abs(cur - prev) / prev > 0.05
  )
  UNION ALL
  SELECT 'VOLUME_SURGE' AS alert_type, symbol AS subject, event_time AS t FROM (
    WITH t AS (
      SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
    ), v AS (
      SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
    ), r AS (
      SELECT *, (timestamp // 60000) * 60000 AS ws,
             avg(volume) OVER (PARTITION BY symbol, timestamp // 60000 ORDER BY timestamp, topic_partition, record_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS av
      FROM v
    )
    SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
           topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
           volume AS current_volume, av AS average_volume,
           CASE WHEN av = 0 THEN 0 ELSE volume / av END AS surge_multiplier, 'VOLUME_SURGE' AS alert_type
    FROM r WHERE volume > 3 * av
  )
  UNION ALL
  SELECT 'HIGH_VOLATILITY' AS alert_type, symbol AS subject, event_time AS t FROM (
    WITH t AS (
      SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
    ), v AS (
      SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
    ), r AS (
      SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY timestamp, topic_partition, record_offset) AS pp FROM v
    ), s AS (
      SELECT *, coalesce(avg(abs(price - pp) / pp) OVER (PARTITION BY symbol ORDER BY timestamp, topic_partition, record_offset
                         ROWS BETWEEN 18 PRECEDING AND CURRENT ROW), 0) AS score
      FROM r
    )
    SELECT symbol, topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
           score AS volatility_score, 0.02::DOUBLE AS threshold, 5 AS period, 'HIGH_VOLATILITY' AS alert_type
    FROM s WHERE score > 0.02
  )
  UNION ALL
  SELECT 'SENSOR_ANOMALY' AS alert_type, sensor_key AS subject, event_time AS t FROM (
    WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
    f AS (SELECT *, sensor_id || '_' || sensor_type AS sensor_key FROM d WHERE value IS NOT NULL AND isfinite(value)),
    w AS (SELECT f.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM f, range(0, 10) r(k))
    , r AS (
      SELECT *, avg(value) OVER x AS mean, coalesce(stddev_samp(value) OVER x, 0) AS sd
      FROM w WINDOW x AS (PARTITION BY sensor_key, ws ORDER BY timestamp, topic_partition, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ), z AS (SELECT *, CASE WHEN sd = 0 THEN 0 ELSE (value - mean) / sd END AS z FROM r)
    SELECT sensor_key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
           topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time, value AS current_value,
           mean, sd AS standard_deviation, z AS z_score, 'SENSOR_ANOMALY' AS alert_type
    FROM z WHERE abs(z) > 2.5
  )
  UNION ALL
  SELECT 'SENSOR_MAINTENANCE' AS alert_type, sensor_id AS subject, last_seen AS t FROM (
    WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings)
    , a AS (SELECT *, epoch_us(ingest_time) // 1000 - timestamp AS age_ms FROM d)
    SELECT topic_partition, record_offset, sensor_id, battery_level, make_timestamp(timestamp * 1000) AS last_seen, age_ms,
           CASE WHEN battery_level < 20 THEN 'LOW_BATTERY' ELSE 'OFFLINE' END AS maintenance_type,
           'SENSOR_MAINTENANCE' AS alert_type
    FROM a WHERE battery_level < 20 OR age_ms > 300000
  )
  UNION ALL
  SELECT 'WEATHER_SENSOR_CORRELATION' AS alert_type, sensor_id AS subject, event_time AS t FROM (
    WITH r AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
    w AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings)
    SELECT r.topic_partition AS sensor_partition, r.record_offset AS sensor_offset, w.topic_partition AS weather_partition,
           w.record_offset AS weather_offset, r.sensor_id, w.station_id, make_timestamp(r.timestamp * 1000) AS event_time,
           r.value AS sensor_temperature, w.temperature AS weather_temperature, abs(r.value - w.temperature) AS deviation,
           'WEATHER_SENSOR_CORRELATION' AS alert_type
    FROM r JOIN site_stations s ON r.location = s.location
    JOIN w ON w.station_id = s.station_id AND abs(r.timestamp - w.timestamp) <= 120000
    WHERE r.sensor_type = 'temperature' AND r.value IS NOT NULL AND isfinite(r.value)
      AND w.temperature IS NOT NULL AND isfinite(w.temperature) AND abs(r.value - w.temperature) > 10
  )
)
SELECT make_timestamp((epoch_us(t) // 3600000000) * 3600000000) AS hour_start, alert_type,
       count(*) AS alerts, count(DISTINCT subject) AS subjects
FROM a GROUP BY ALL
