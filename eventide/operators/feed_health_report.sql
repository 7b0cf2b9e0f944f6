-- What feed health report returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH a AS (
  SELECT topic, topic_partition, record_offset, record_key, timestamp, ingest_time, NULL AS limit_ms FROM stock_ticks
  UNION ALL
  SELECT topic, topic_partition, record_offset, record_key, timestamp, ingest_time, 500 AS limit_ms FROM user_events
  UNION ALL
  SELECT topic, topic_partition, record_offset, record_key, timestamp, ingest_time, 2000 AS limit_ms FROM sensor_readings
  UNION ALL
  SELECT topic, topic_partition, record_offset, record_key, timestamp, ingest_time, 5000 AS limit_ms FROM weather_readings
), d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM a),
m AS (
  SELECT *, epoch_us(ingest_time) // 1000 - timestamp AS lag_ms,
         max(timestamp) OVER (PARTITION BY topic ORDER BY ingest_time, topic_partition, record_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
  FROM d
), r AS (SELECT topic, (epoch_us(ingest_time) // 3600000000) AS h, count(*) AS received FROM a GROUP BY ALL),
s AS (
  SELECT topic, (epoch_us(ingest_time) // 3600000000) AS h, count(*) AS distinct_records,
         count(*) FILTER (WHERE lag_ms > limit_ms) AS lag_alerts, count(*) FILTER (WHERE timestamp < wm) AS late_records,
         max(lag_ms) AS max_lag_ms
  FROM m GROUP BY ALL
)
SELECT topic, make_timestamp(h * 3600000000) AS hour_start, received, distinct_records, received - distinct_records AS redelivered,
       lag_alerts, late_records, max_lag_ms
FROM r JOIN s USING (topic, h)
