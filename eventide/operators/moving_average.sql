-- What moving average returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), w AS (
  SELECT v.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM v, range(0, 5) r(k)
)
SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       avg(price) AS average_price, count(*) AS tick_count
FROM w GROUP BY symbol, ws
