-- Log returns between closes exactly one minute apart.
SELECT later.symbol, later.start_time, ln(later."close" / earlier."close") AS log_return
FROM {{closes}} later
JOIN {{closes}} earlier ON earlier.symbol = later.symbol AND earlier.end_time = later.start_time
