WITH ranked AS (
    SELECT symbol, -log_return AS loss, count(*) OVER (PARTITION BY symbol) AS return_count,
           row_number() OVER (PARTITION BY symbol ORDER BY log_return) AS place
    FROM {{returns}}
), levels AS (
    SELECT *, unnest([95, 99]) AS confidence FROM ranked WHERE return_count >= 20
)
SELECT symbol, confidence, return_count,
       (return_count * (100 - confidence) + 99) // 100 AS tail_count,
       min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM levels
WHERE place <= tail_count
GROUP BY symbol, confidence, return_count
