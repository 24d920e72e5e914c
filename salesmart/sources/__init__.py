"""Readers and writers: input tables, text-file dialects and the warehouse."""

from salesmart.sources.tables import read_input
from salesmart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_input"]
