"""Sources and sinks: raw Parquet tables, delimited text files, catalog tables."""
