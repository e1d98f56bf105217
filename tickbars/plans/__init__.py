"""Query plan patterns that keep tasks small when keys are heavily skewed."""
