-- The watermark before and after each delivery of the trades in `delivered`.
SELECT delivery,
       date_trunc('millisecond', max(max("timestamp")) OVER (
           ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) - INTERVAL 2 MINUTE AS before_run,
       max(max("timestamp")) OVER (ORDER BY delivery) - INTERVAL 2 MINUTE AS after_run
FROM delivered
GROUP BY delivery
