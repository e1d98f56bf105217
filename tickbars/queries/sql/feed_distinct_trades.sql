SELECT symbol, trade_id, message_id, price, volume, "timestamp",
       count(*) OVER (PARTITION BY symbol, trade_id) AS copies
FROM {{feed_fields}}
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, message_id) = 1
