"""Writers: partitioned Parquet datasets and stage CSV files."""
