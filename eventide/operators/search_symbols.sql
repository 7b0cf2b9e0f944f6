-- What search symbols returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events)
SELECT topic_partition, record_offset, user_id, make_timestamp(timestamp * 1000) AS event_time, page,
       CASE WHEN contains(upper(page), 'AAPL') THEN 'AAPL' WHEN contains(upper(page), 'GOOGL') THEN 'GOOGL'
            WHEN contains(upper(page), 'MSFT') THEN 'MSFT' WHEN contains(upper(page), 'AMZN') THEN 'AMZN'
            WHEN contains(upper(page), 'TSLA') THEN 'TSLA' WHEN contains(upper(page), 'META') THEN 'META'
            WHEN contains(upper(page), 'NVDA') THEN 'NVDA' WHEN contains(upper(page), 'NFLX') THEN 'NFLX' END AS symbol
FROM d WHERE event_type = 'SEARCH'
