"""Default values for parameters shared across jobs."""

from datetime import timedelta

# Duration of a single socket listener run.
CAPTURE_DURATION = timedelta(seconds=120)

# Default listener subscription.
PRODUCTS = ("BTC-USD", "ETH-USD")
CHANNELS = ("ticker",)

CANDLE_WIDTH = timedelta(minutes=1)

# How long a stream waits for late trades before it closes a window.
WATERMARK_DELAY = timedelta(minutes=2)

# Prices strictly above this threshold trigger an alert.
ALERT_THRESHOLD = 100_000.0

# Clock skew tolerance: how far a trade's event time may lead or lag its receive time.
MAX_CLOCK_LEAD = timedelta(minutes=2)
MAX_CLOCK_LAG = timedelta(hours=24)

# The asset in which turnover, indices and conversion rates are denominated.
USD_ASSET = "USD"
