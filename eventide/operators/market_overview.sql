-- What market overview returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *
  FROM stock_ticks
), v AS (
  SELECT *, (timestamp // 60000) * 60000 AS w
  FROM t
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), s AS (
  SELECT w, symbol, sum(volume) AS vol, sum(price * volume) AS pv,
         min({'t': timestamp, 'p': topic_partition, 'o': record_offset}) AS first_seen
  FROM v GROUP BY w, symbol
), m AS (
  SELECT w, sum(vol) AS tv, sum(pv) AS pv, count(*) AS n,
         list(symbol ORDER BY first_seen) AS syms
  FROM s GROUP BY w
)
SELECT make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 60000) * 1000) AS window_end,
       tv::BIGINT AS total_volume,
       CASE WHEN tv = 0 THEN NULL ELSE pv / tv END AS average_price,
       n::BIGINT AS active_symbols,
       syms[1:3] AS top_gainers,
       syms[greatest(len(syms) - 2, 1):len(syms)] AS top_losers,
       'NEUTRAL' AS market_trend
FROM m
