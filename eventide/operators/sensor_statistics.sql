-- What sensor statistics returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
f AS (SELECT *, sensor_id || '_' || sensor_type AS sensor_key FROM d WHERE value IS NOT NULL AND isfinite(value)),
w AS (SELECT f.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM f, range(0, 10) r(k))
SELECT sensor_key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       count(*) AS reading_count, avg(value) AS mean_value, coalesce(stddev_samp(value), 0) AS std_dev,
       list(value ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC)[1] AS latest_value
FROM w GROUP BY sensor_key, ws
