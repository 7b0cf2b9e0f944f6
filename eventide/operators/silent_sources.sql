-- What silent sources returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH s AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, sensor_id AS source_id, timestamp, topic_partition, record_offset FROM sensor_readings
  UNION ALL
  SELECT DISTINCT ON (topic, topic_partition, record_offset) topic, station_id, timestamp, topic_partition, record_offset FROM weather_readings
), g AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY topic, source_id ORDER BY timestamp, topic_partition, record_offset) AS prev FROM s
), a AS (SELECT topic, max(timestamp) AS as_of FROM s GROUP BY topic),
l AS (SELECT topic, source_id, max(timestamp) AS last_ms FROM s GROUP BY ALL)
SELECT topic AS source_topic, source_id, make_timestamp(prev * 1000) AS silent_from, make_timestamp(timestamp * 1000) AS silent_until,
       timestamp - prev AS silent_ms
FROM g WHERE timestamp - prev > 60000
UNION ALL
SELECT l.topic, source_id, make_timestamp(last_ms * 1000), NULL, as_of - last_ms FROM l JOIN a USING (topic) WHERE as_of - last_ms > 60000
