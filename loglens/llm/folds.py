"""Choosing labelled rows: those to learn from and those held out, by id, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves the remainder ``fold``; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def among_lowest(order: Column, wanted: int, count: Column | int) -> Column:
    """Whether a 64-bit hash may be one of the ``wanted`` lowest of ``count`` different hashes.

    Some more rows pass than wanted, by ten standard deviations. Filtering with this before sorting keeps
    what is sorted in one task at the sample's size, however many tasks read the table.
    """
    most = wanted + 10 * wanted ** 0.5
    return order / 2.0 ** 64 + 0.5 <= F.lit(most) / F.greatest(F.lit(1.0), F.lit(count).cast("double"))
