-- What message rates returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH a AS (
  SELECT topic, ingest_time FROM stock_ticks
  UNION ALL
  SELECT topic, ingest_time FROM user_events
  UNION ALL
  SELECT topic, ingest_time FROM sensor_readings
  UNION ALL
  SELECT topic, ingest_time FROM weather_readings
), w AS (
  SELECT topic, (epoch_us(ingest_time) // 30000000) * 30000000 - k * 30000000 AS ws FROM a, range(0, 10) r(k)
)
SELECT topic, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) AS message_count, count(*) / 300.0 AS messages_per_second
FROM w GROUP BY topic, ws
