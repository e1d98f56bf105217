WITH records AS (
    SELECT symbol, start_time, high
    FROM candle_lake
    WHERE symbol IS NOT NULL AND isfinite(high)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY start_time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(high > max(high) OVER earlier, true)
)
SELECT *, lag(high) OVER history AS previous_high, lag(start_time) OVER history AS previous_time
FROM records
WINDOW history AS (PARTITION BY symbol ORDER BY start_time)
