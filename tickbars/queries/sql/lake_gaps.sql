WITH named AS (
    SELECT * FROM candle_lake WHERE symbol IS NOT NULL
), stretches AS (
    SELECT symbol, end_time AS gap_start,
           lead(start_time) OVER (PARTITION BY symbol ORDER BY start_time) AS gap_end
    FROM named
)
SELECT symbol, gap_start, gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes,
       missing_minutes - count(start_time) AS outage_minutes
FROM stretches
LEFT JOIN (SELECT DISTINCT start_time FROM named) ON start_time >= gap_start AND start_time < gap_end
WHERE gap_end > gap_start
GROUP BY symbol, gap_start, gap_end
