"""Typed readers for landed tables, and sinks for the results."""
