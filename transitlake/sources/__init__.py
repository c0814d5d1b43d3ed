"""Sources and sinks: stored Parquet tables, delivered ZIP archives, JDBC."""
