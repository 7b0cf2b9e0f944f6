-- What the delivery audit returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH landed AS (
  SELECT topic, topic_partition, record_offset, min(ingest_time) AS ingest_time FROM (
    SELECT topic, topic_partition, record_offset, ingest_time FROM stock_ticks
    UNION ALL SELECT topic, topic_partition, record_offset, ingest_time FROM user_events
    UNION ALL SELECT topic, topic_partition, record_offset, ingest_time FROM sensor_readings
    UNION ALL SELECT topic, topic_partition, record_offset, ingest_time FROM weather_readings)
  GROUP BY ALL
), sent AS (
  SELECT topic, topic_partition, record_offset, count(*) AS receipts, min(acked_at) AS first_acked_at FROM send_receipts
  WHERE topic_partition IS NOT NULL AND record_offset IS NOT NULL GROUP BY ALL
)
SELECT topic, topic_partition, record_offset,
       CASE WHEN l.topic IS NULL THEN 'NOT_LANDED' WHEN s.topic IS NULL THEN 'NO_RECEIPT' ELSE 'SEVERAL_RECEIPTS' END AS status,
       coalesce(receipts, 0) AS receipts, first_acked_at, ingest_time
FROM landed l FULL JOIN sent s USING (topic, topic_partition, record_offset)
WHERE l.topic IS NULL OR s.topic IS NULL OR receipts > 1
