-- Every topic record as a typed trade.
WITH texts AS (
    SELECT *, TRY(decode(value)) AS text FROM topic_records
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS object FROM texts
), fields AS (
    SELECT *, json_extract_string(object, '$.timestamp') AS time_text,
           [CASE WHEN json_type(number) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      AND isfinite(TRY_CAST(number AS DOUBLE)) THEN TRY_CAST(number AS DOUBLE) END
            FOR number IN json_extract(object, ['$.price', '$.volume'])] AS numbers
    FROM objects
)
SELECT record_offset AS seq, json_extract_string(object, '$.symbol') AS symbol,
       numbers[1] AS price, numbers[2] AS volume, {{iso_time}} AS "timestamp", delivery
FROM fields
