WITH delivered AS {{topic_trades}}
SELECT start_time, end_time, symbol,
       first(price ORDER BY "timestamp", seq) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", seq) AS "close", sum(volume) AS volume,
       count(*) FILTER (end_time <= before_run) AS late_trades,
       count(*) - late_trades AS timely_trades
FROM delivered JOIN {{run_watermarks}} USING (delivery)
GROUP BY start_time, end_time, symbol
HAVING late_trades > 0
