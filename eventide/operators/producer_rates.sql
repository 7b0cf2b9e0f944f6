-- What producer rates returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH w AS (
  SELECT producer_instance, outcome, (epoch_us(attempted_at) // 30000000) * 30000000 - k * 30000000 AS ws
  FROM send_attempts, range(0, 10) r(k)
)
SELECT producer_instance, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) FILTER (WHERE outcome = 'SENT') AS sent, count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'SENT') / 300.0 AS sent_per_second,
       count(*) FILTER (WHERE outcome = 'FAILED') / 300.0 AS failed_per_second
FROM w GROUP BY producer_instance, ws
