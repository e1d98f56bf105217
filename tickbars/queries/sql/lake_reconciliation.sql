WITH counted AS {{archive_trades}}, compared AS (
    SELECT r.symbol, timezone('UTC', r.start_time)::DATE AS trade_date,
           s.start_time IS NOT NULL AS is_stored, abs(r."close" - s."close") AS close_gap,
           [pair[1] IS NOT DISTINCT FROM pair[2]
                OR (abs(pair[1] - pair[2]) <= 1e-9 * abs(pair[1])) IS TRUE
            FOR pair IN [[r."open", s."open"], [r.high, s.high], [r.low, s.low],
                         [r."close", s."close"], [r.volume, s.volume]]] AS agreements
    FROM {{counted_candles}} r
    LEFT JOIN candle_lake s
        ON r.symbol IS NOT DISTINCT FROM s.symbol AND r.start_time = s.start_time
)
SELECT symbol, trade_date, count(*) AS candles, count(*) FILTER (NOT is_stored) AS missing,
       count(*) FILTER (is_stored AND list_contains(agreements, false)) AS differing,
       max(close_gap) FILTER (isfinite(close_gap)) AS largest_close_gap
FROM compared
GROUP BY symbol, trade_date
