-- What user segments returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
a AS (
  SELECT user_id, (timestamp // 3600000) * 3600000 AS h, count(*) AS n, count(DISTINCT event_type) AS d,
         bool_or(event_type = 'PURCHASE') AS purchased, max(timestamp) AS last_ms
  FROM e GROUP BY ALL
), b AS (SELECT *, least(n::DOUBLE * d::DOUBLE / 10.0::DOUBLE, 10.0::DOUBLE) AS score FROM a)
SELECT user_id, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       CASE WHEN purchased THEN 'CUSTOMER' WHEN n > 10 THEN 'HIGH_ENGAGEMENT' WHEN n > 3 THEN 'MEDIUM_ENGAGEMENT'
            ELSE 'LOW_ENGAGEMENT' END AS segment,
       score AS activity_score,
       CASE WHEN score > 7 THEN 'HIGH' WHEN score > 4 THEN 'MEDIUM' ELSE 'LOW' END AS engagement_level,
       n AS event_count, make_timestamp(last_ms * 1000) AS last_active_time
FROM b
