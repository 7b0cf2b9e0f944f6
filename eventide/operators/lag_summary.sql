-- What lag summary returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM stock_ticks
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM user_events
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM sensor_readings
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM weather_readings
), l AS (SELECT topic, epoch_us(ingest_time) // 1000 - timestamp AS lag_ms FROM d)
SELECT topic, count(*) AS record_count, sum(lag_ms)::BIGINT AS total_lag_ms, sum(lag_ms) / count(*) AS mean_lag_ms,
       min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms
FROM l GROUP BY topic
