-- What battery forecast returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH r AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings WHERE battery_level BETWEEN 0 AND 100
),
o AS (
  SELECT *, row_number() OVER w AS n, coalesce(battery_level - lag(battery_level) OVER w > 10, false) AS renewed
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp, topic_partition, record_offset)
),
c AS (
  SELECT *, max(CASE WHEN renewed THEN n ELSE 0 END) OVER (PARTITION BY sensor_id) AS from_n,
         (timestamp - min(timestamp) OVER (PARTITION BY sensor_id)) / 86400000.0 AS day
  FROM o
),
s AS (
  SELECT sensor_id, count(*) AS readings, arg_max(battery_level, n) AS last_level, max(timestamp) AS last_ms,
         CASE WHEN max(timestamp) > min(timestamp) THEN regr_slope(battery_level, day) END AS level_per_day
  FROM c WHERE n >= from_n GROUP BY sensor_id
)
SELECT sensor_id, readings, last_level, make_timestamp(last_ms * 1000) AS last_seen, level_per_day,
       CASE WHEN last_level < 20 THEN 0.0
            WHEN level_per_day <= -0.01 THEN (last_level - 20) / -level_per_day END AS days_left
FROM s
