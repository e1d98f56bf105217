WITH delivered AS {{topic_trades}}, spread AS (
    SELECT symbol, price, start_time - to_minutes(unnest(range(5))) AS start_time FROM delivered
)
SELECT start_time, start_time + INTERVAL 5 MINUTE AS end_time, symbol, count(*) AS trades,
       max(price) FILTER (price > 0) AS high, min(price) FILTER (price > 0) AS low,
       coalesce(high > 1.01 * low, false) AS is_volatile
FROM spread
WHERE start_time + INTERVAL 5 MINUTE <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM delivered)
GROUP BY start_time, symbol
