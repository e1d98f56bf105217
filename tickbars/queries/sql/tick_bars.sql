WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", seq) - 1) // 100
           AS bar_no
    FROM {{sized_trades}}
)
SELECT symbol, bar_no, min("timestamp") AS first_time, max("timestamp") AS last_time,
       first(price ORDER BY "timestamp", seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", seq) AS "close", sum(volume) AS volume, count(*) AS trades
FROM numbered
GROUP BY symbol, bar_no
