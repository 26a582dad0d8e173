"""Spark-native audience analytics lake.

Web-traffic reports computed from hit tables, message logs landed as typed or raw
Bronze Parquet (batch or Structured Streaming), Bronze refined into the Silver
table, operational tables replicated and kept as current state, and periodic
extracts with gap detection and backfill. Every operator is a DataFrame-to-DataFrame
function built from Spark's own functions; jobs in ``plans`` and ``streaming`` wire
them to sources and sinks.
"""

__version__ = "0.1.0"
