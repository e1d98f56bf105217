WITH peaked AS (
    SELECT *, max("close") OVER (PARTITION BY symbol ORDER BY start_time) AS peak FROM {{closes}}
), deepest AS (
    SELECT symbol, 1 - "close" / peak AS max_drawdown,
           CASE WHEN max_drawdown > 0 THEN start_time END AS trough_time,
           CASE WHEN max_drawdown > 0 THEN peak END AS peak_price
    FROM peaked
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, start_time) = 1
)
SELECT deepest.*, min(start_time) FILTER ("close" = peak_price) AS peak_time,
       min(start_time) FILTER (start_time > trough_time AND "close" >= peak_price) AS recovery_time
FROM deepest JOIN peaked USING (symbol)
GROUP BY ALL
