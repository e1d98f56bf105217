SELECT seq, symbol, "timestamp", price, quantile_disc(price, 0.5) OVER bucket AS median_price
FROM {{priced_trades}}
WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTE, "timestamp"))
QUALIFY count(*) OVER bucket >= 5 AND (price > 1.05 * median_price OR price < 0.95 * median_price)
