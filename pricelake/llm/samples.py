"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """Fold of a document: CRC-32 of its doc_id as text, modulo ``folds``. Rows without doc_id count as id ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def last_chosen(wanted: int, n: int) -> int:
    """The greatest 64-bit hash to choose, so that about ``wanted`` of ``n`` rows are chosen, however many there are."""
    return min(2**64 * wanted // max(n, 1), 2**64) - 2**63 - 1


def sample_per_label(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so the same table always gives the same sample.
    """
    place = F.xxhash64(F.lit("sample"), F.col(key))
    counts = rows.groupBy(label).count().collect()  # one row per label value
    chosen = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place <= last_chosen(per_label, n)))
    return rows.filter(chosen)
