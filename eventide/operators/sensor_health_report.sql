-- What sensor health report returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings)
, m AS (SELECT max(timestamp) AS as_of FROM d)
SELECT sensor_id, count(*) AS readings, make_timestamp(min(timestamp) * 1000) AS first_seen,
       make_timestamp(max(timestamp) * 1000) AS last_seen,
       list(battery_level ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC)[1] AS last_battery_level,
       min(battery_level) AS min_battery_level,
       coalesce(list(battery_level ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC)[1] < 20, false) AS low_battery,
       any_value(m.as_of) - max(timestamp) > 300000 AS offline,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) AS unusable_readings
FROM d, m GROUP BY sensor_id
