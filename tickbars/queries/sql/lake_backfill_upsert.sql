WITH counted AS {{archive_trades}}, versions AS (
    SELECT *, true AS is_rebuilt FROM {{counted_candles}}
    UNION ALL BY NAME
    SELECT *, false AS is_rebuilt FROM candle_lake
)
SELECT * EXCLUDE (is_rebuilt),
       CASE WHEN count(*) OVER candle = 2 THEN 'replaced'
            WHEN is_rebuilt THEN 'inserted' ELSE 'kept' END AS origin
FROM versions
WINDOW candle AS (PARTITION BY symbol, start_time)
QUALIFY is_rebuilt = bool_or(is_rebuilt) OVER candle
