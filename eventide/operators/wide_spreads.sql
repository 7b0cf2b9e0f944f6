-- What wide spreads returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT topic_partition, record_offset, symbol, price, bid, ask, ask - bid AS spread,
       (ask - bid) / price * 100 AS spread_pct
FROM v WHERE (ask - bid) / price * 100 > 1.0 AND NOT isnan(ask - bid)
