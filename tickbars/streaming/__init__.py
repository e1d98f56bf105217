"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, output locations and a checkpoint, and returns the
running query. A ``bounded`` query processes all available data and terminates; an unbounded query
runs until stopped. Both resume from their checkpoint without losing or duplicating rows.
"""
