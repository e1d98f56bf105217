-- Every feed message with its top-level fields converted; `object` is null if it is malformed.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(value) THEN
                  CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS object
    FROM feed_messages
), texts AS (
    SELECT *, json_keys(object) AS keys,
           json_extract_string(object, '$.time') AS time_text,
           json_extract_string(object, '$.trade_id') AS id_text,
           [CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN json_extract_string(
                object, ['$.price', '$.last_size', '$.best_bid', '$.best_ask'])] AS numbers
    FROM objects
)
SELECT message_id, capture_id, received_at, value, object, time_text,
       json_extract_string(object, '$.type') AS channel,
       json_extract_string(object, '$.product_id') AS symbol,
       lower(json_extract_string(object, '$.side')) AS side,
       list_has_all(keys, ['price', 'product_id']) AS is_trade,
       numbers[1] AS price,
       CASE WHEN list_contains(keys, 'last_size') THEN numbers[2] ELSE 0 END AS volume,
       numbers[3] AS bid,
       numbers[4] AS ask,
       CASE WHEN regexp_full_match(id_text, '\s*[+-]?\d+\s*')
            THEN TRY_CAST(id_text AS BIGINT) END AS trade_id,
       {{iso_time}} AS "timestamp"
FROM texts
