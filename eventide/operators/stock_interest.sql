-- What stock interest returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
), v AS (
  SELECT * FROM t WHERE price IS NOT NULL AND isfinite(price) AND price > 0
), e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
q AS (SELECT *, CASE WHEN contains(upper(page), 'AAPL') THEN 'AAPL' WHEN contains(upper(page), 'GOOGL') THEN 'GOOGL'
            WHEN contains(upper(page), 'MSFT') THEN 'MSFT' WHEN contains(upper(page), 'AMZN') THEN 'AMZN'
            WHEN contains(upper(page), 'TSLA') THEN 'TSLA' WHEN contains(upper(page), 'META') THEN 'META'
            WHEN contains(upper(page), 'NVDA') THEN 'NVDA' WHEN contains(upper(page), 'NFLX') THEN 'NFLX' END AS symbol FROM e WHERE event_type = 'SEARCH'),
p AS (
  SELECT v.symbol, v.topic_partition AS tick_partition, v.record_offset AS tick_offset,
         q.topic_partition AS search_partition, q.record_offset AS search_offset,
         v.timestamp AS tick_ms, v.price AS stock_price, q.user_id, abs(v.timestamp - q.timestamp) AS time_lag
  FROM v JOIN q ON v.symbol = q.symbol AND abs(v.timestamp - q.timestamp) <= 120000
)
SELECT symbol, tick_partition, tick_offset, search_partition, search_offset, make_timestamp(tick_ms * 1000) AS event_time,
       stock_price, user_id, time_lag, 'USER_SEARCH_STOCK_PRICE' AS correlation_type
FROM p
