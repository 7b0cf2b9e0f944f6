-- What consumer rule checks returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
-- NaN is tested on the text form: DuckDB can drop NOT isnan(...) on Parquet columns whose statistics record no NaN.
WITH s AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM stock_ticks),
u AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM user_events),
r AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
w AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings),
sv AS (SELECT * FROM s WHERE price IS NOT NULL AND isfinite(price) AND price > 0),
x AS (
  SELECT topic, topic_partition, record_offset, record_key, 'HIGH_VOLUME' AS rule, epoch_us(ingest_time) // 1000 - timestamp AS lag_ms FROM sv WHERE volume > 100000
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'WIDE_SPREAD', epoch_us(ingest_time) // 1000 - timestamp FROM sv WHERE (ask - bid) / price * 100 > 1.0
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'PURCHASE', epoch_us(ingest_time) // 1000 - timestamp FROM u WHERE event_type = 'PURCHASE'
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'LOGIN', epoch_us(ingest_time) // 1000 - timestamp FROM u WHERE event_type = 'LOGIN'
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'HIGH_LAG', epoch_us(ingest_time) // 1000 - timestamp FROM u WHERE epoch_us(ingest_time) // 1000 - timestamp > 500
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'SENSOR_TEMPERATURE', epoch_us(ingest_time) // 1000 - timestamp FROM r
    WHERE sensor_type = 'temperature' AND value::VARCHAR NOT IN ('nan', '-nan') AND (value > 50 OR value < -5)
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'LOW_BATTERY', epoch_us(ingest_time) // 1000 - timestamp FROM r WHERE battery_level < 10
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'HIGH_LAG', epoch_us(ingest_time) // 1000 - timestamp FROM r WHERE epoch_us(ingest_time) // 1000 - timestamp > 2000
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'EXTREME_WEATHER', epoch_us(ingest_time) // 1000 - timestamp FROM w
    WHERE temperature::VARCHAR NOT IN ('nan', '-nan') AND (temperature > 50 OR temperature < -20)
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'HIGH_WIND', epoch_us(ingest_time) // 1000 - timestamp FROM w WHERE wind_speed::VARCHAR NOT IN ('nan', '-nan') AND wind_speed > 50
  UNION ALL SELECT topic, topic_partition, record_offset, record_key, 'HIGH_LAG', epoch_us(ingest_time) // 1000 - timestamp FROM w WHERE epoch_us(ingest_time) // 1000 - timestamp > 5000
)
SELECT * FROM x
