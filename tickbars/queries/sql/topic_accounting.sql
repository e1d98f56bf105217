WITH judged AS (
    SELECT time_bucket(INTERVAL 1 HOUR, appended_at) AS hour_start,
           CASE WHEN symbol IS NULL AND price IS NULL AND volume IS NULL AND "timestamp" IS NULL
                    THEN 'unreadable'
                WHEN "timestamp" IS NULL THEN 'no_time'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN price IS NULL THEN 'no_price'
                WHEN volume IS NULL THEN 'no_volume' END AS lack
    FROM {{decoded_records}} JOIN topic_records ON seq = record_offset
)
SELECT hour_start, count(*) AS records,
       count(*) FILTER (lack = 'unreadable') AS unreadable,
       count(*) FILTER (lack = 'no_time') AS no_time,
       count(*) FILTER (lack = 'no_symbol') AS no_symbol,
       count(*) FILTER (lack = 'no_price') AS no_price,
       count(*) FILTER (lack = 'no_volume') AS no_volume,
       count(*) FILTER (lack IS NULL) AS complete
FROM judged
GROUP BY hour_start
