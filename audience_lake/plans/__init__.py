"""Jobs over a folder of lake tables.

Each public job takes ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet``, and returns a DataFrame. Jobs that land data (streams, extracts,
backfills) write into a fresh folder under the cluster's shared folder and return
what they read back from it.
"""
