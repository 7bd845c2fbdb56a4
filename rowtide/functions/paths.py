"""Column expressions for a row's source file path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_folders(levels: int, path_col: str = "_metadata.file_path") -> Column:
    """Return the last ``levels`` directories of a file path, such as ``day=02/hour=03`` for two levels."""
    return F.substring_index(F.substring_index(path_col, "/", -levels - 1), "/", levels)
