SELECT seq, symbol, "timestamp", price, volume, delivery
FROM trades
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, "timestamp", price, volume ORDER BY delivery, seq) = 1
