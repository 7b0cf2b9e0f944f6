-- What conversion funnel returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH e AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
c AS (SELECT *, (timestamp // 86400000) * 86400000 AS dstart FROM e
      WHERE event_type IN ('PURCHASE', 'SIGNUP', 'SUBSCRIPTION', 'ADD_TO_CART'))
SELECT user_id, make_timestamp(dstart * 1000) AS window_start, make_timestamp((dstart + 86400000) * 1000) AS window_end,
       'PURCHASE' AS conversion_type, list(event_type ORDER BY timestamp, topic_partition, record_offset) AS funnel_steps, count(*) AS touchpoints,
       (max(CASE WHEN event_type = 'PURCHASE' THEN timestamp END) - min(timestamp)) // 60000 AS time_to_convert
FROM c GROUP BY user_id, dstart HAVING bool_or(event_type = 'PURCHASE')
