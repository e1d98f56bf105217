-- The candles with a symbol and a positive close.
SELECT * FROM candle_lake WHERE symbol IS NOT NULL AND "close" > 0 AND isfinite("close")
