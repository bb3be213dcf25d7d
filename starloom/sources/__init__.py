"""Sources and sinks: listing tables, landed CSV lines and files, Parquet and catalog tables."""
