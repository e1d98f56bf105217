WITH exact AS (
    SELECT *, timezone('UTC', "timestamp")::DATE AS trade_date,
           (volume::VARCHAR::DECIMAL(24, 8) * 100000000)::HUGEINT AS units
    FROM {{sized_trades}}
    WHERE volume BETWEEN 1e-8 AND 1e15
), numbered AS (
    SELECT *, (50 * (sum(units) OVER (whole_day ORDER BY "timestamp", seq) - units)
               // sum(units) OVER whole_day)::INT AS bar_no
    FROM exact
    WINDOW whole_day AS (PARTITION BY symbol, trade_date)
)
SELECT symbol, trade_date, bar_no, min("timestamp") AS first_time, max("timestamp") AS last_time,
       first(price ORDER BY "timestamp", seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", seq) AS "close", sum(units) / 1e8 AS volume,
       count(*) AS trades
FROM numbered
GROUP BY symbol, trade_date, bar_no
