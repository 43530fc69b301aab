"""Incremental jobs that keep stored results current as files land."""
