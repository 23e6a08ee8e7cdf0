"""Sources and sinks: Parquet tables, feed documents and JSON-lines batches."""
