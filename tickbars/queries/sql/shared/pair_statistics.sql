-- Statistics of every two symbols over the minutes in which both have a return.
WITH moves AS {{returns}}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return) AS varies,
       CASE WHEN varies THEN corr(a.log_return, b.log_return) END AS correlation,
       CASE WHEN varies THEN regr_slope(a.log_return, b.log_return) END AS beta
FROM moves a JOIN moves b ON a.start_time = b.start_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
