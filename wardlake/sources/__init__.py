"""Reading and writing zone tables: raw, staging and curated.

A zone is either a catalog database or a root path. In a root path a table
lives in the folder (or file) ``<root>/<table>.parquet``.
"""

from wardlake.sources.tables import (
    read_raw, read_table, table_path, write_parquet, read_parquet, distinct_locations,
)
from wardlake.sources.csv import write_csv, read_csv
from wardlake.sources.scratch import work_location

__all__ = [
    "read_raw", "read_table", "table_path", "write_parquet", "read_parquet",
    "distinct_locations", "write_csv", "read_csv", "work_location",
]
