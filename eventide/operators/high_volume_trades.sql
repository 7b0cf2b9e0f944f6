-- What high volume trades returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT topic_partition, record_offset, symbol, make_timestamp(timestamp * 1000) AS event_time, price, volume
FROM v WHERE volume > 100000
