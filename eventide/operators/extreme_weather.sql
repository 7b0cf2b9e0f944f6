-- What extreme weather returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
-- NaN is tested on the text form: DuckDB can drop NOT isnan(...) on Parquet columns whose statistics record no NaN.
WITH d AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings)
SELECT topic_partition, record_offset, station_id, make_timestamp(timestamp * 1000) AS event_time, temperature
FROM d WHERE temperature::VARCHAR NOT IN ('nan', '-nan') AND (temperature > 50 OR temperature < -20)
