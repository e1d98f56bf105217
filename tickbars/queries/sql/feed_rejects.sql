SELECT message_id, value,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN is_trade AND price IS NULL THEN 'bad_price'
            WHEN is_trade AND volume IS NULL THEN 'bad_volume' END AS reason
FROM {{feed_fields}}
WHERE reason IS NOT NULL
