"""Writers: partitioned Parquet appends and period overwrites, JSON extracts, logs."""
