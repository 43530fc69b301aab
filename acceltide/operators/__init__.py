"""DataFrame operators: cleaning, summaries, spot rollups, series, reports."""
