"""Safe references to columns whose names may hold dots, spaces or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that treats ``name`` literally (no struct-field dots)."""
    return F.col(quoted(name))
