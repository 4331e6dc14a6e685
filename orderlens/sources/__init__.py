"""Declared schemas and loaders for the seven source tables."""

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import SalesTables, load_tables, read_table

__all__ = ["SCHEMAS", "SalesTables", "load_tables", "read_table"]
