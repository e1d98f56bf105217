SELECT symbol, price, count(*) AS trades, (sum(count(*)) OVER ())::BIGINT AS total_trades
FROM trades
WHERE symbol IS NOT NULL AND price > 0 AND isfinite(price)
GROUP BY symbol, price
QUALIFY 1000 * count(*) >= total_trades
