-- What user journeys returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
g AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 1800000
                 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, topic_partition, record_offset)
),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY timestamp, topic_partition, record_offset ROWS UNBOUNDED PRECEDING) AS sn FROM g
),
s AS (
  SELECT session_id, min(timestamp) AS first_ms, max(timestamp) AS last_ms,
         list(user_id ORDER BY timestamp, topic_partition, record_offset)[1] AS user_id, count(*) AS total_events,
         list(event_type ORDER BY timestamp, topic_partition, record_offset) AS event_types,
         bool_or(event_type = 'PURCHASE') AS is_converted
  FROM n GROUP BY session_id, sn
)
SELECT session_id, make_timestamp(first_ms * 1000) AS session_start, user_id, total_events,
       (last_ms - first_ms) // 60000 AS duration_minutes, event_types AS conversion_path, is_converted
FROM s WHERE is_converted OR total_events > 5
