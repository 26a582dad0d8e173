"""Readers: lake tables, message logs (Kafka or Parquet), JDBC snapshots."""
