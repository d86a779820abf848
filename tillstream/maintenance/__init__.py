"""Jobs that load, repair and reorganise the Parquet table."""
