"""Retail demand analytics and forecasting on Spark.

The package rolls orders and order lines up into daily sales series, builds
month-by-weekday reports, validates store feeds, derives calendar features,
trains and scores boosted-tree models, measures forecast accuracy and
generates reproducible seasonal order data, all as DataFrame operations that
Spark plans, partitions and runs on a cluster.

Layout:

* ``functions``  column expressions (dates, rounding, keyed random draws)
* ``sources``    table scans, CSV import/export, versioned table writes, the store feed
* ``operators``  DataFrame-to-DataFrame building blocks
* ``ml``         settings parsing and boosted-tree training and scoring
* ``plans``      end-to-end jobs that read the tables of a data folder
* ``streaming``  Structured Streaming jobs that keep results current
"""

__all__ = ["session"]
