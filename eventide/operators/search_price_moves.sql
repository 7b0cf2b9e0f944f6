-- What search price moves returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks
  WHERE price > 0 AND price::VARCHAR NOT IN ('nan', 'inf')
), e AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *,
         list_filter(['AAPL','GOOGL','MSFT','AMZN','TSLA','META','NVDA','NFLX'], lambda s: contains(upper(page), s))[1] AS sym
  FROM user_events WHERE event_type = 'SEARCH'
), m AS (
  SELECT topic_partition, record_offset, user_id, sym, timestamp,
         (SELECT arg_max(price, (t.timestamp, t.topic_partition, t.record_offset)) FROM t
          WHERE t.symbol = e.sym AND t.timestamp <= e.timestamp) AS price_before,
         (SELECT arg_max(price, (t.timestamp, t.topic_partition, t.record_offset)) FROM t
          WHERE t.symbol = e.sym AND t.timestamp > e.timestamp AND t.timestamp <= e.timestamp + 120000) AS price_after
  FROM e WHERE sym IS NOT NULL
)
SELECT topic_partition, record_offset, user_id, sym AS symbol, make_timestamp(timestamp * 1000) AS event_time,
       price_before, price_after, (price_after - price_before) / price_before * 100 AS change_percent
FROM m
