WITH numbered AS (
    SELECT *, count(*) FILTER (high <= 100000) OVER history AS episode,
           lead(start_time) OVER history IS NULL AS is_last
    FROM candle_lake
    WHERE symbol IS NOT NULL AND isfinite(high)
    WINDOW history AS (PARTITION BY symbol ORDER BY start_time)
)
SELECT symbol, min(start_time) AS episode_start, max(end_time) AS episode_end, count(*) AS candles,
       max(high) AS peak, first(start_time ORDER BY high DESC, start_time) AS peak_time,
       bool_or(is_last) AS ongoing
FROM numbered
WHERE high > 100000
GROUP BY symbol, episode
