"""Marketplace analytics on Spark: from CSV exports to a star schema, data quality checks, reports and dashboards."""
