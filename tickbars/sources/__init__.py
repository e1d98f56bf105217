"""Readers and writers for tables, captured frames, the trade topic and the candle lake."""
