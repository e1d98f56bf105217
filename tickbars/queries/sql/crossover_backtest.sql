WITH signals AS (
    SELECT symbol, start_time, "close", fast_span, slow_span,
           count(*) OVER slow = slow_span
               AND avg("close") OVER fast > 1.000000001::DOUBLE * avg("close") OVER slow AS signal
    FROM {{closes}}, (VALUES (5), (10), (20)) f(fast_span), (VALUES (50), (100), (200)) s(slow_span)
    WINDOW history AS (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time),
           fast AS (history ROWS fast_span - 1 PRECEDING),
           slow AS (history ROWS slow_span - 1 PRECEDING)
), steps AS (
    SELECT *, lag(signal, 1, false) OVER history <> lag(signal, 2, false) OVER history AS is_order,
           if(lag(signal, 2, false) OVER history, ln("close" / lag("close") OVER history), 0) AS earned
    FROM signals
    WINDOW history AS (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time)
), levels AS (
    SELECT *, sum(earned + if(is_order, ln(0.999), 0))
                  OVER (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time) AS level
    FROM steps
), peaks AS (
    SELECT *, max(level) OVER (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time) AS peak
    FROM levels
)
SELECT symbol, fast_span, slow_span, count(*) FILTER (is_order) AS orders,
       arg_max(level, start_time) AS net_log_return, max(1 - exp(level - peak)) AS max_drawdown,
       ln(arg_max("close", start_time) / arg_min("close", start_time)) AS hold_log_return
FROM peaks
GROUP BY symbol, fast_span, slow_span
