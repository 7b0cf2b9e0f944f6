-- What price bars returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *, timestamp // 60000 * 60000 AS bar FROM stock_ticks
  WHERE price > 0 AND price::VARCHAR NOT IN ('nan', 'inf')
), b AS (
  SELECT symbol, bar, arg_min(price, (timestamp, topic_partition, record_offset)) AS o, max(price) AS h, min(price) AS l,
         arg_max(price, (timestamp, topic_partition, record_offset)) AS c, sum(price * volume) / nullif(sum(volume), 0) AS a,
         sum(volume)::BIGINT AS v, count(*) AS n
  FROM t GROUP BY symbol, bar
), every AS (
  SELECT symbol, unnest(range(min(bar), max(bar) + 1, 60000)) AS bar FROM b GROUP BY symbol
), f AS (
  SELECT e.symbol, e.bar, o, h, l, a, v, n, last_value(c IGNORE NULLS) OVER (PARTITION BY e.symbol ORDER BY e.bar) AS c
  FROM every e LEFT JOIN b ON b.symbol IS NOT DISTINCT FROM e.symbol AND b.bar = e.bar
)
SELECT symbol, make_timestamp(bar * 1000) AS window_start, make_timestamp((bar + 60000) * 1000) AS window_end,
       coalesce(o, c) AS open_price, coalesce(h, c) AS high_price, coalesce(l, c) AS low_price, c AS close_price,
       a AS average_price, CASE WHEN n IS NULL THEN 0 ELSE v END AS volume, coalesce(n, 0) AS ticks
FROM f
