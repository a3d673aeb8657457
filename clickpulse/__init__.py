"""clickpulse: Spark-native analytics for e-commerce clickstreams.

From a log of product views, cart adds and purchases (read as files or as a
stream of JSON messages) clickpulse ranks brands, maintains a per-brand
report, counts live activity per event type and product category, and feeds
the watchlist bars and rolling series of a dashboard.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the same code runs in batch and in Structured Streaming and is planned by
Catalyst.
"""

__version__ = "0.1.0"
