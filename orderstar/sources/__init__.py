"""Reading the extract in its delivered forms and storing warehouse tables."""

from orderstar.sources.extract import read_catalog, read_csv_lines, read_deltas, read_extract, read_source
from orderstar.sources.tables import SchemaMismatchError, TableStore

__all__ = [
    "SchemaMismatchError",
    "TableStore",
    "read_catalog",
    "read_csv_lines",
    "read_deltas",
    "read_extract",
    "read_source",
]
