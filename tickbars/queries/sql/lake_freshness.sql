WITH latest AS (
    SELECT symbol, max(end_time) AS last_end, last("close" ORDER BY start_time) AS last_close,
           date_diff('minute', max(end_time), max(max(end_time)) OVER ()) AS minutes_behind
    FROM candle_lake
    GROUP BY symbol
)
SELECT symbol, base_asset IS NOT NULL AS listed, last_end, last_close, minutes_behind,
       CASE WHEN last_end IS NULL THEN 'never' WHEN minutes_behind > 5 THEN 'stale'
            ELSE 'fresh' END AS state
FROM latest FULL JOIN products USING (symbol)
WHERE symbol IS NOT NULL
