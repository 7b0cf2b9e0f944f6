-- What sensor weather returns, stated in DuckDB SQL over the feed tables; the tests compare the Spark query with it.
WITH r AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM sensor_readings),
w AS (SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM weather_readings)
SELECT r.topic_partition AS sensor_partition, r.record_offset AS sensor_offset, w.topic_partition AS weather_partition,
       w.record_offset AS weather_offset, r.sensor_id, w.station_id, make_timestamp(r.timestamp * 1000) AS event_time,
       r.value AS sensor_temperature, w.temperature AS weather_temperature, abs(r.value - w.temperature) AS deviation,
       'WEATHER_SENSOR_CORRELATION' AS alert_type
FROM r JOIN site_stations s ON r.location = s.location
JOIN w ON w.station_id = s.station_id AND abs(r.timestamp - w.timestamp) <= 120000
WHERE r.sensor_type = 'temperature' AND r.value IS NOT NULL AND isfinite(r.value)
  AND w.temperature IS NOT NULL AND isfinite(w.temperature) AND abs(r.value - w.temperature) > 10
