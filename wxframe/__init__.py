"""wxframe: daily weather series as Spark DataFrame jobs.

The package ingests archive replies and staging CSV text into typed observation
tables, reduces the raw load log to current rows, derives summaries, rolling
metrics, climate figures and data-quality reports, keeps a type-2 history of
revised rows, fits a trend forecast for every series and merges actuals with
forecasts into reporting tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation.  Nothing is collected to the driver
and nothing loops over series.
"""

__version__ = "0.1.0"
