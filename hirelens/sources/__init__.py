"""Reading and writing tables: Parquet tables, CSV files, table replacement."""
from hirelens.sources.tables import read_table, replace_table, superseded_versions, table_exists, table_path

__all__ = [ "read_table", "replace_table",
           "superseded_versions", "table_exists", "table_path"]
