-- What message counts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH c AS (
  SELECT topic, (SELECT count(*) FROM stock_ticks x WHERE x.topic = d.topic) AS received, count(*) AS distinct_records,
         count(*) FILTER (WHERE NOT (price IS NOT NULL AND isfinite(price) AND price > 0)) AS failed
  FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks) d GROUP BY topic
  UNION ALL
  SELECT topic, (SELECT count(*) FROM user_events x WHERE x.topic = d.topic) AS received, count(*) AS distinct_records,
         count(*) FILTER (WHERE false) AS failed
  FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events) d GROUP BY topic
  UNION ALL
  SELECT topic, (SELECT count(*) FROM sensor_readings x WHERE x.topic = d.topic) AS received, count(*) AS distinct_records,
         count(*) FILTER (WHERE NOT (value IS NOT NULL AND isfinite(value))) AS failed
  FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings) d GROUP BY topic
  UNION ALL
  SELECT topic, (SELECT count(*) FROM weather_readings x WHERE x.topic = d.topic) AS received, count(*) AS distinct_records,
         count(*) FILTER (WHERE NOT (temperature IS NOT NULL AND isfinite(temperature) AND humidity IS NOT NULL AND isfinite(humidity) AND pressure IS NOT NULL AND isfinite(pressure) AND wind_speed IS NOT NULL AND isfinite(wind_speed))) AS failed
  FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings) d GROUP BY topic
)
SELECT topic, CASE WHEN topic LIKE '%protobuf' THEN 'protobuf' ELSE 'avro' END AS message_format, received,
       distinct_records, distinct_records - failed AS accepted, failed
FROM c
