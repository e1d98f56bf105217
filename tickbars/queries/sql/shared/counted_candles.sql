-- The candles of the trades in `counted`.
SELECT start_time, end_time, symbol,
       first(price ORDER BY "timestamp", seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", seq) AS "close", sum(volume) AS volume
FROM counted
GROUP BY start_time, end_time, symbol
