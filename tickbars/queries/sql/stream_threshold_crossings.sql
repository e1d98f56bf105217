SELECT seq, symbol, "timestamp", price,
       CASE WHEN price > 100000 THEN 'raised' ELSE 'cleared' END AS event
FROM trades
WHERE symbol IS NOT NULL AND price > 0 AND isfinite(price)
QUALIFY (price > 100000)
    <> lag(price > 100000, 1, false) OVER (PARTITION BY symbol ORDER BY delivery, seq)
