"""Choose a bounded, repeatable sample of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_per_label(rows: DataFrame, label: str, id_column: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, or all if there are no
    more.  A hash of the id chooses them, so reruns take the same rows."""
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.lit(None).cast("double")
    for value, n in counts:
        share = F.when(F.col(label) == value, F.lit(min(1.0, rows_per_label / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
