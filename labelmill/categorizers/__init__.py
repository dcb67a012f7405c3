"""Categorizers: pluggable functions that label a batch of values inside a Spark task."""
