-- What search term conversions returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
g AS (
  SELECT *, row_number() OVER w AS n,
         CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
  FROM e WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, topic_partition, record_offset)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY n) AS session_no FROM g),
p AS (
  SELECT *, max(CASE WHEN event_type = 'PURCHASE' THEN n END) OVER (PARTITION BY session_id, session_no) AS bought,
         trim(regexp_replace(lower(url_decode(replace(regexp_extract(page, '[?&]q=([^&#]*)', 1), '+', ' '))),
                             '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS term
  FROM s
),
t AS (
  SELECT term, session_id, session_no, count(*) AS searches, list(DISTINCT user_id) AS users,
         coalesce(max(bought) > min(n), false) AS converted
  FROM p WHERE event_type = 'SEARCH' AND term <> '' GROUP BY ALL
)
SELECT term, sum(searches)::BIGINT AS searches, len(list_distinct(flatten(list(users)))) AS users, count(*) AS sessions,
       count(*) FILTER (converted) AS converted_sessions, count(*) FILTER (converted) / count(*) AS conversion_rate
FROM t GROUP BY term
