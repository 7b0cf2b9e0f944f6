-- What the session gap profile returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH e AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events
), g AS (
  SELECT user_id, timestamp - lag(timestamp) OVER (PARTITION BY session_id ORDER BY timestamp, topic_partition, record_offset) AS gap
  FROM e
)
SELECT user_id, count(*) AS gaps, quantile_disc(gap, 0.5) AS median_gap_ms, quantile_disc(gap, 0.95) AS p95_gap_ms,
       quantile_disc(gap, 0.99) AS p99_gap_ms, max(gap) AS max_gap_ms, count(*) FILTER (gap > 1800000) AS session_breaks
FROM g WHERE gap IS NOT NULL GROUP BY user_id
