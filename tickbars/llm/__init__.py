"""Operators that turn crawled pages, documents and chat logs into training data.

Nothing else in the library imports this package. See ``README.md`` in this directory.
"""
