-- What market movers returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), s AS (
  SELECT (timestamp // 60000) * 60000 AS ws, symbol,
         list(price ORDER BY timestamp, topic_partition, record_offset)[1] AS first_price,
         list(price ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC)[1] AS last_price
  FROM v GROUP BY ALL
), r AS (SELECT *, last_price / first_price - 1 AS ret FROM s)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       list(symbol ORDER BY ret DESC, symbol)[1:3] AS top_gainers,
       list(symbol ORDER BY ret ASC, symbol)[1:3] AS top_losers,
       avg(ret) AS mean_return,
       CASE WHEN avg(ret) > 1e-12 THEN 'BULLISH' WHEN avg(ret) < -1e-12 THEN 'BEARISH' ELSE 'NEUTRAL' END AS market_trend
FROM r GROUP BY ws
