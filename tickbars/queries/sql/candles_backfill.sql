WITH counted AS {{archive_trades}}
SELECT * FROM {{counted_candles}}
