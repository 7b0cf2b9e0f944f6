-- What low battery returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings)
SELECT topic_partition, record_offset, sensor_id, make_timestamp(timestamp * 1000) AS event_time, battery_level
FROM d WHERE battery_level < 10
