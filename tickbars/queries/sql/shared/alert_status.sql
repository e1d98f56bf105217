-- The status of the column `max_price`.
CASE WHEN max_price IS NULL THEN 'no_data' WHEN max_price > 100000 THEN 'alert' ELSE 'ok' END
