"""Filterable star schema measures and dashboard datasets."""
