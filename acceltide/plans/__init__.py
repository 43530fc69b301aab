"""Composed jobs: read a folder of landed tables and return a result."""
