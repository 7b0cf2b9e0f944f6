-- What validate ticks returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH t AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks)
SELECT topic_partition, record_offset, symbol, price,
       CASE WHEN price IS NULL THEN 'missing_price' WHEN NOT isfinite(price) THEN 'not_finite'
            ELSE 'non_positive' END AS reason
FROM t WHERE price IS NULL OR NOT isfinite(price) OR price <= 0
