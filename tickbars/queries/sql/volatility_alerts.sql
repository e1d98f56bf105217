SELECT symbol, start_time, log_return, sqrt(avg(log_return * log_return) OVER past) AS baseline,
       count(*) OVER past AS history
FROM {{returns}}
WINDOW past AS (PARTITION BY symbol ORDER BY epoch(start_time)
                RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING)
QUALIFY history >= 20 AND baseline > 0 AND abs(log_return) > 4 * baseline
