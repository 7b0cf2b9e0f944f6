-- What volatility alerts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), r AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY timestamp, topic_partition, record_offset) AS pp FROM v
), s AS (
  SELECT *, coalesce(avg(abs(price - pp) / pp) OVER (PARTITION BY symbol ORDER BY timestamp, topic_partition, record_offset
                     ROWS BETWEEN 18 PRECEDING AND CURRENT ROW), 0) AS score
  FROM r
)
SELECT symbol, topic_partition, record_offset, make_timestamp(timestamp * 1000) AS event_time,
       score AS volatility_score, 0.02::DOUBLE AS threshold, 5 AS period, 'HIGH_VOLATILITY' AS alert_type
FROM s WHERE score > 0.02
