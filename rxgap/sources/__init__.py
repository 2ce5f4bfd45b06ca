"""Data sources and sinks: archives, CSV, Parquet, JDBC and the warehouse."""
