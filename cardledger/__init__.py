"""Card catalog and price analytics on Spark.

Loads nested catalog and price feeds into typed tables, keeps them current
with upserts and refreshes, ranks printings by price, prices whole corpora of
deck lists and writes reports and CSV exports, all as DataFrame operations.
"""

__version__ = "0.1.0"
