"""Typed readers for the raw tables and writers/readers for result tables (marts)."""

from shopmetrics.sources.tables import RAW_SCHEMAS, Tables, read_raw

__all__ = ["RAW_SCHEMAS", "Tables", "read_raw"]
