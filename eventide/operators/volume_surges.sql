-- What volume surges returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), r AS (
  SELECT *, (timestamp // 60000) * 60000 AS ws,
         avg(volume) OVER (PARTITION BY symbol, timestamp // 60000 ORDER BY timestamp, topic_partition, record_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS av
  FROM v
)
SELECT symbol, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
       volume AS current_volume, av AS average_volume,
       CASE WHEN av = 0 THEN 0 ELSE volume / av END AS surge_multiplier, 'VOLUME_SURGE' AS alert_type
FROM r WHERE volume > 3 * av
