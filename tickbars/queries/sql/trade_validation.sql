SELECT DISTINCT seq, trades.symbol,
       CASE WHEN products.symbol IS NULL THEN 'unknown_symbol'
            WHEN status IS DISTINCT FROM 'online' THEN 'not_online'
            WHEN "timestamp" IS NULL THEN 'no_time'
            WHEN "timestamp" > received_at + INTERVAL 2 MINUTE
              OR "timestamp" < received_at - INTERVAL 24 HOUR THEN 'bad_clock'
            WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
            WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume'
       END AS reason
FROM trades LEFT JOIN products ON products.symbol = trades.symbol
WHERE reason IS NOT NULL
