-- What the user profile job returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark job with it.
WITH e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
g AS (
  SELECT *, row_number() OVER w AS n,
         CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, topic_partition, record_offset)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY n) AS session_no FROM g),
s AS (
  SELECT list(user_id ORDER BY n)[1] AS owner, coalesce(bool_or(event_type = 'PURCHASE'), false) AS converted
  FROM n GROUP BY session_id, session_no
),
o AS (SELECT owner, count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions FROM s GROUP BY owner),
u AS (
  SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'PURCHASE') AS purchases, min(timestamp) AS first_ms, max(timestamp) AS last_ms,
         (list(country ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC) FILTER (country <> ''))[1] AS last_country,
         (list(device ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC) FILTER (device <> ''))[1] AS last_device
  FROM e GROUP BY user_id
)
SELECT user_id, events, purchases, coalesce(sessions, 0) AS sessions, coalesce(converted_sessions, 0) AS converted_sessions,
       make_timestamp(first_ms * 1000) AS first_seen, make_timestamp(last_ms * 1000) AS last_seen, last_country, last_device
FROM u LEFT JOIN o ON user_id IS NOT DISTINCT FROM owner
