-- What sensor maintenance returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings)
, a AS (SELECT *, epoch_us(ingest_time) // 1000 - timestamp AS age_ms FROM d)
SELECT topic_partition, record_offset, sensor_id, battery_level, make_timestamp(timestamp * 1000) AS last_seen, age_ms,
       CASE WHEN battery_level < 20 THEN 'LOW_BATTERY' ELSE 'OFFLINE' END AS maintenance_type,
       'SENSOR_MAINTENANCE' AS alert_type
FROM a WHERE battery_level < 20 OR age_ms > 300000
