-- hourly temperatures per station name, gaps filled linearly by row position
WITH d AS (
    SELECT DISTINCT station_name, date_time, temp_c FROM weather_hourly
),
n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_name ORDER BY date_time, temp_c NULLS LAST) AS rn
    FROM d
),
f AS (
    SELECT *,
        LAST_VALUE(CASE WHEN temp_c IS NOT NULL THEN rn END IGNORE NULLS) OVER (
            PARTITION BY station_name ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_rn,
        LAST_VALUE(temp_c IGNORE NULLS) OVER (
            PARTITION BY station_name ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_t,
        FIRST_VALUE(CASE WHEN temp_c IS NOT NULL THEN rn END IGNORE NULLS) OVER (
            PARTITION BY station_name ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_rn,
        FIRST_VALUE(temp_c IGNORE NULLS) OVER (
            PARTITION BY station_name ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_t
    FROM n
)
SELECT station_name, date_time, temp_c,
    CASE
        WHEN temp_c IS NOT NULL THEN temp_c
        WHEN prev_t IS NULL THEN NULL
        WHEN next_t IS NULL THEN prev_t
        ELSE prev_t + (next_t - prev_t) * (rn - prev_rn) / (next_rn - prev_rn)
    END AS temperature
FROM f
