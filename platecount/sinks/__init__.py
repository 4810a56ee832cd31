"""Output sinks: Parquet or CSV tables, and JSON documents for web pages."""
