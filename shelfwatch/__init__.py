"""shelfwatch: a Spark-native price monitor for product catalogues.

The library turns fetched catalogue pages and landed product cards into typed
observations, folds observation runs into a product dimension and an
append-only price history, and answers the questions a price monitor asks of
that history: the current catalogue, price changes, per-product series,
headline figures and CSV or Parquet reports. Batch jobs and Structured
Streaming jobs share the same DataFrame operators.
"""

__version__ = "0.1.0"
