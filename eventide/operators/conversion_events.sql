-- What conversion events returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events)
SELECT topic_partition, record_offset, user_id, session_id, event_type, make_timestamp(timestamp * 1000) AS event_time
FROM d WHERE event_type IN ('PURCHASE', 'SIGNUP', 'SUBSCRIPTION', 'ADD_TO_CART')
