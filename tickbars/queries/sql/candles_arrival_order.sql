SELECT start_time, end_time, symbol,
       first(price ORDER BY seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY seq) AS "close", sum(volume) AS volume,
       "open" IS DISTINCT FROM first(price ORDER BY "timestamp", seq)
           OR "close" IS DISTINCT FROM last(price ORDER BY "timestamp", seq) AS order_matters
FROM {{archive_trades}}
GROUP BY start_time, end_time, symbol
