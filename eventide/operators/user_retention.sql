-- What user retention returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (
  SELECT DISTINCT user_id, timestamp // 86400000 AS day FROM user_events
), u AS (
  SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first FROM d
), every AS (
  SELECT first, count(*) AS new_users, unnest(range(first, (SELECT max(day) FROM d) + 1)) AS day FROM u WHERE day = first GROUP BY first
)
SELECT make_timestamp(e.first * 86400000000) AS cohort_day, make_timestamp(e.day * 86400000000) AS active_day, new_users,
       count(u.day) AS active_users, count(u.day) / new_users AS retention
FROM every e LEFT JOIN u ON u.first = e.first AND u.day = e.day GROUP BY e.first, e.day, new_users
