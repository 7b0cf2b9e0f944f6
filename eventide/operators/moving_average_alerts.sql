-- What moving average alerts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), w AS (
  SELECT v.*, (timestamp // 60000) * 60000 - k * 60000 AS ws FROM v, range(0, 5) r(k)
), r AS (
  SELECT *, avg(price) OVER (PARTITION BY symbol, ws ORDER BY timestamp, topic_partition, record_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM w
), r2 AS (
  SELECT *, lag(cur) OVER (PARTITION BY symbol, ws ORDER BY timestamp, topic_partition, record_offset) AS prev FROM r
)
SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
       cur AS current_average, prev AS previous_average, (cur - prev) / prev * 100 AS change_percent,
       'MOVING_AVERAGE_CHANGE' AS alert_type
FROM r2 WHERE abs(cur - prev) / prev > 0.05
