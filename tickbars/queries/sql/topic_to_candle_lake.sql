WITH counted AS {{topic_trades}}
SELECT * FROM {{counted_candles}}
WHERE end_time <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM counted)
