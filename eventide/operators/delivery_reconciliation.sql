-- What delivery reconciliation returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM stock_ticks
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM user_events
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM sensor_readings
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, topic_partition, record_offset, record_key, timestamp, ingest_time FROM weather_readings
), l AS (SELECT topic, epoch_us(ingest_time) // 3600000000 AS h, count(*) AS landed FROM d GROUP BY ALL),
s AS (
  SELECT topic, epoch_us(attempted_at) // 3600000000 AS h, count(*) FILTER (WHERE outcome = 'SENT') AS sent,
         count(*) FILTER (WHERE outcome = 'FAILED') AS failed
  FROM send_attempts GROUP BY ALL
)
SELECT topic, make_timestamp(h * 3600000000) AS hour_start, coalesce(sent, 0) AS sent, coalesce(failed, 0) AS failed,
       coalesce(landed, 0) AS landed, coalesce(sent, 0) - coalesce(landed, 0) AS difference
FROM s FULL OUTER JOIN l USING (topic, h)
