"""Incremental staging from a stream of landed raw records."""
