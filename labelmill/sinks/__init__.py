"""Sinks for JSON Lines and CSV directories, HTTP APIs and dry runs."""
