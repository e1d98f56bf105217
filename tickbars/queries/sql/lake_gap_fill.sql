WITH spaced AS (
    SELECT *, date_diff('minute', end_time, lead(start_time) OVER (
               PARTITION BY symbol ORDER BY start_time)) AS missing
    FROM {{closes}}
), fillers AS (
    SELECT *, to_minutes(unnest(range(1, missing + 1))) AS later FROM spaced WHERE missing <= 60
)
SELECT start_time, end_time, symbol, "open", high, low, "close", volume, false AS is_filled
FROM spaced
UNION ALL
SELECT start_time + later, end_time + later, symbol, "close", "close", "close", "close", 0, true
FROM fillers
