"""Data sources and targets: catalog tables, files and databases."""

from tableferry.sources.catalog import CatalogTable
from tableferry.sources.database import Database, DatabaseTable, embedded_database
from tableferry.sources.files import FileTable
from tableferry.sources.table import Table, Target, View

__all__ = [
    "CatalogTable",
    "Database",
    "DatabaseTable",
    "FileTable",
    "Table",
    "Target",
    "View",
    "embedded_database",
]
