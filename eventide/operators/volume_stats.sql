-- What volume stats returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       avg(volume) AS average_volume,
       list(volume ORDER BY timestamp DESC, topic_partition DESC, record_offset DESC)[1] AS latest_volume,
       count(*) AS tick_count
FROM (SELECT v.*, (timestamp // 60000) * 60000 AS ws FROM v) GROUP BY symbol, ws
