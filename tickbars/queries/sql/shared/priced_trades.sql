-- Each archived trade with a symbol, a time and a positive price, once.
SELECT DISTINCT seq, symbol, "timestamp", price, volume
FROM trades
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price > 0 AND isfinite(price)
