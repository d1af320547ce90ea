"""Batch jobs that write data: ingestion, warehouse build, incremental updates and full refresh."""
