"""Column expressions shared by the jobs: parsing, rounding and classifiers."""
