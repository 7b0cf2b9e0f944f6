-- What producer send counts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH k AS (
  SELECT producer_instance, topic, message_format, outcome, 'ALL' AS error_class FROM send_attempts
  UNION ALL
  SELECT producer_instance, topic, message_format, outcome, error_class FROM send_attempts WHERE error_class IS NOT NULL
)
SELECT producer_instance, topic, error_class, min(message_format) AS message_format, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'SENT') AS sent, count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'FAILED') / count(*) AS failure_ratio
FROM k GROUP BY producer_instance, topic, error_class
HAVING error_class = 'ALL' OR count(*) FILTER (WHERE outcome = 'FAILED') > 0
