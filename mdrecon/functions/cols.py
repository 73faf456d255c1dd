"""Small helpers for accepting column names or Column objects alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(column) -> Column:
    return column if isinstance(column, Column) else F.col(column)
