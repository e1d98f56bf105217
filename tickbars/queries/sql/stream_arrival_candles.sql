WITH counted AS {{topic_trades}}
SELECT start_time, end_time, symbol,
       first(price ORDER BY seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY seq) AS "close", sum(volume) AS volume
FROM counted
WHERE end_time <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM counted)
GROUP BY start_time, end_time, symbol
