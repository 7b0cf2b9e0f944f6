-- What redelivery duplicates returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH c AS (
  SELECT 'stock_ticks' AS t, (SELECT count(*) FROM stock_ticks) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT topic_partition, record_offset FROM stock_ticks)) AS distinct_records,
         (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c NOT IN ('topic', 'topic_partition', 'record_offset', 'record_key', 'ingest_time', 'metadata'))
                                 
                                FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks))) AS distinct_payloads,
         (SELECT any_value(topic) FROM stock_ticks) AS topic
  UNION ALL
  SELECT 'user_events' AS t, (SELECT count(*) FROM user_events) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT topic_partition, record_offset FROM user_events)) AS distinct_records,
         (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c NOT IN ('topic', 'topic_partition', 'record_offset', 'record_key', 'ingest_time', 'metadata'))
                                 
                                FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events))) AS distinct_payloads,
         (SELECT any_value(topic) FROM user_events) AS topic
  UNION ALL
  SELECT 'sensor_readings' AS t, (SELECT count(*) FROM sensor_readings) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT topic_partition, record_offset FROM sensor_readings)) AS distinct_records,
         (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c NOT IN ('topic', 'topic_partition', 'record_offset', 'record_key', 'ingest_time', 'metadata'))
                                 , list_sort(map_entries(metadata))
                                FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings))) AS distinct_payloads,
         (SELECT any_value(topic) FROM sensor_readings) AS topic
  UNION ALL
  SELECT 'weather_readings' AS t, (SELECT count(*) FROM weather_readings) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT topic_partition, record_offset FROM weather_readings)) AS distinct_records,
         (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c NOT IN ('topic', 'topic_partition', 'record_offset', 'record_key', 'ingest_time', 'metadata'))
                                 
                                FROM (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings))) AS distinct_payloads,
         (SELECT any_value(topic) FROM weather_readings) AS topic
)
SELECT topic, rows, distinct_records, rows - distinct_records AS redelivered_rows, distinct_payloads,
       distinct_records - distinct_payloads AS retried_records
FROM c
