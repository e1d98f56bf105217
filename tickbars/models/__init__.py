"""Models fitted to the candle data lake. Rows stay in Spark; only parameters reach the driver."""
