-- What sensor anomalies returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
f AS (SELECT *, sensor_id || '_' || sensor_type AS sensor_key FROM d WHERE value IS NOT NULL AND isfinite(value)),
w AS (SELECT f.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM f, range(0, 10) r(k))
, r AS (
  SELECT *, avg(value) OVER x AS mean, coalesce(stddev_samp(value) OVER x, 0) AS sd
  FROM w WINDOW x AS (PARTITION BY sensor_key, ws ORDER BY timestamp, topic_partition, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), z AS (SELECT *, CASE WHEN sd = 0 THEN 0 ELSE (value - mean) / sd END AS z FROM r)
SELECT sensor_key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time, value AS current_value,
       mean, sd AS standard_deviation, z AS z_score, 'SENSOR_ANOMALY' AS alert_type
FROM z WHERE abs(z) > 2.5
