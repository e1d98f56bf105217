"""Batch jobs that write tables, and the end-to-end feed-to-alert pipeline."""
