WITH warmest AS (
  SELECT sensor_number, recorded_at, max(temperature) AS temperature
  FROM (${cold_room_readings})
  GROUP BY ALL
),
marked AS (
  SELECT *, lag(temperature) OVER in_time > 5
            AND recorded_at <= lag(recorded_at) OVER in_time + INTERVAL 300 SECOND AS continues
  FROM warmest
  WINDOW in_time AS (PARTITION BY sensor_number ORDER BY recorded_at)
),
runs AS (
  SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY sensor_number ORDER BY recorded_at) AS run
  FROM marked WHERE temperature > 5
)
SELECT sensor_number, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS reading_count, max(temperature) AS peak_temperature
FROM runs
GROUP BY sensor_number, run
