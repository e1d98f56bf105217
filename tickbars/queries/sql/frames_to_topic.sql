WITH frames AS (
    SELECT *, row_number() OVER (ORDER BY message_id) - 1 AS record_offset
    FROM {{feed_fields}}
    WHERE value IS NOT NULL
)
SELECT record_offset, symbol, price, volume, time_text AS "timestamp"
FROM frames
WHERE channel = 'ticker' AND symbol IN (SELECT symbol FROM products)
  AND price IS NOT NULL AND volume IS NOT NULL
