-- What sensor temperature alerts returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
-- NaN is tested on the text form: DuckDB can drop NOT isnan(...) on Parquet columns whose statistics record no NaN.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings)
SELECT topic_partition, record_offset, sensor_id, make_timestamp(timestamp * 1000) AS event_time, value
FROM d WHERE sensor_type = 'temperature' AND value::VARCHAR NOT IN ('nan', '-nan') AND (value > 50 OR value < -5)
