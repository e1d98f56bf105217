WITH measured AS (
    SELECT *, quantile_disc(volume, 0.5) OVER past AS usual_volume, count(*) OVER past AS history
    FROM candle_lake
    WHERE symbol IS NOT NULL AND volume > 0 AND isfinite(volume)
    WINDOW past AS (PARTITION BY symbol ORDER BY epoch(start_time)
                    RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING)
)
SELECT symbol, start_time, volume, usual_volume, volume / usual_volume AS ratio
FROM measured
WHERE history >= 20 AND volume > 10 * usual_volume
