"""acceltide: cloud accelerator (GPU/TPU) price analytics on Spark.

The package turns landed AWS, Azure and GCP price catalogs and spot-price
history into per-accelerator hourly observations, cleans them, summarises them
per day, region and cloud, merges spot discounts and computes a market stress
index. Every step is a ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans the work and it scales with the cluster.

Subpackages
-----------
functions  column expressions: parsing, rounding, classification rules
sources    typed readers for landed tables and the summary sink
operators  cleaning, summaries, spot rollups, series metrics, reports
plans      composed jobs that read a folder of tables and return a result
streaming  incremental refresh of the same results from landed files
"""

__version__ = "0.1.0"
