"""Keys that tell rows apart by their content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(*columns: Column) -> Column:
    """A key of a row's id and text that is the same whenever the row is read again.

    Rows whose ids repeat or are null still get different keys if their texts differ. The key is
    never null, so it can be joined on. Keys sort by id, those without one last.
    """
    return F.struct(columns[0].isNull().alias("nameless"), columns[0].alias("id"), F.xxhash64(*columns).alias("hash"))
