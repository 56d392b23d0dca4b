"""Reading the source databases, writing CSV zones, loading and opening the warehouse."""

from starloom.sources.tables import (PRIMARY_TABLES, LEGACY_TABLES, TableSource, FileSource,
                                     JdbcSource, MissingTableError)
from starloom.sources.extract import extract, extract_optional, read_sources, Sources

__all__ = ["PRIMARY_TABLES", "LEGACY_TABLES", "TableSource", "FileSource", "JdbcSource",
           "MissingTableError", "extract", "extract_optional", "read_sources", "Sources"]
