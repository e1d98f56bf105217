SELECT message_id, symbol, price, volume, time_text AS "timestamp"
FROM {{feed_outcomes}}
WHERE outcome = 'published'
