WITH cleaned AS (
    SELECT symbol, start_time AS own_start, unnest([5, 15, 60, 1440]) AS width_minutes,
           [CASE WHEN isfinite(n) THEN n END FOR n IN ["open", high, low, "close", volume]] AS finite
    FROM candle_lake
)
SELECT width_minutes, time_bucket(to_minutes(width_minutes), own_start) AS start_time,
       start_time + to_minutes(width_minutes) AS end_time, symbol,
       first(finite[1] ORDER BY own_start) AS "open", max(finite[2]) AS high, min(finite[3]) AS low,
       last(finite[4] ORDER BY own_start) AS "close", sum(finite[5]) AS volume, count(*) AS minutes
FROM cleaned
GROUP BY width_minutes, start_time, symbol
