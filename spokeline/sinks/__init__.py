"""Sinks: CSV output partitioned by source, the ingest store and Parquet tables with merge support."""
