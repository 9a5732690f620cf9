"""Parquet tables in Spark's catalog, with atomic loads."""

from playmart.warehouse.store import Warehouse
from playmart.warehouse.table import Table

__all__ = ["Table", "Warehouse"]
