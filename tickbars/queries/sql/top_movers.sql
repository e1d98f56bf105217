WITH daily AS (
    SELECT symbol, timezone('UTC', start_time)::DATE AS trade_date,
           arg_min("open", start_time) AS day_open, arg_max("close", start_time) AS day_close,
           day_close / day_open AS change_ratio
    FROM {{closes}}
    WHERE "open" > 0 AND isfinite("open")
    GROUP BY symbol, trade_date
)
SELECT trade_date, CASE WHEN change_ratio > 1 THEN 'gainers' ELSE 'losers' END AS board,
       (row_number() OVER (PARTITION BY trade_date, board
                           ORDER BY sign(1 - change_ratio) * change_ratio, symbol))::INT AS place,
       symbol, day_open, day_close, change_ratio
FROM daily
WHERE change_ratio <> 1
QUALIFY place <= 5
