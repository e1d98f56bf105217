WITH highest AS (
    SELECT max(high) AS max_price, replace(printf('%.2f', max_price), 'inf', 'Infinity') AS shown
    FROM candle_lake
    WHERE NOT isnan(high)
)
SELECT max_price, 100000::DOUBLE AS threshold, {{alert_status}} AS status,
       CASE status WHEN 'no_data' THEN 'No data: the lake holds no price yet'
                   WHEN 'alert' THEN 'Alert: ' || shown || ' is above the limit of 100000.00'
                   ELSE 'OK: ' || shown || ' is within the limit of 100000.00' END AS message
FROM highest
