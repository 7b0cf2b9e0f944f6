-- What lag alerts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH u AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key,
         epoch_us(ingest_time) // 1000 - timestamp AS lag_ms, 500 AS limit_ms FROM user_events
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key,
         epoch_us(ingest_time) // 1000 - timestamp, 2000 FROM sensor_readings
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key,
         epoch_us(ingest_time) // 1000 - timestamp, 5000 FROM weather_readings
)
SELECT topic, topic_partition, record_offset, record_key, lag_ms, limit_ms::BIGINT AS limit_ms FROM u WHERE lag_ms > limit_ms
