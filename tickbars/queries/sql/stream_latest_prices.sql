SELECT symbol, last(seq ORDER BY "timestamp", seq) AS last_seq, max("timestamp") AS last_time,
       last(price ORDER BY "timestamp", seq) AS last_price, max(price) AS max_price,
       {{alert_status}} AS status
FROM trades
WHERE symbol IS NOT NULL AND price > 0 AND isfinite(price)
  AND "timestamp" <= received_at + INTERVAL 2 MINUTE
GROUP BY symbol
