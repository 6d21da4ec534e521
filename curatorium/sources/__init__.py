"""Readers for the catalog tables and for landed source payloads (JSON, XML, HTML)."""

from .catalog import CATALOG_TABLES, SCHEMAS, Catalog, latest_payloads, read_table

__all__ = ["CATALOG_TABLES", "SCHEMAS", "Catalog", "latest_payloads", "read_table"]
