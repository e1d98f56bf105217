WITH neighbours AS (
    SELECT capture_id, symbol, trade_id,
           lag(trade_id) OVER (PARTITION BY capture_id, symbol ORDER BY trade_id) AS previous
    FROM {{feed_fields}}
    WHERE symbol IS NOT NULL AND trade_id >= 0
)
SELECT capture_id, symbol, previous + 1 AS first_missing, trade_id - 1 AS last_missing,
       trade_id - previous - 1 AS missed
FROM neighbours
WHERE trade_id - previous > 1
